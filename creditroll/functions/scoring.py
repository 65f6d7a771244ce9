"""Relevance scoring and ranking of search hits."""

# BM25 term saturation and length normalisation (Robertson and Zaragoza, 2009).
K1 = 1.2
B = 0.75

# Hits are ordered by score, then by id. Ties are common for whole-value terms, so scores are rounded
# to six decimals to keep floating-point summation order from affecting the ranking.
HIT_ORDER = ("round(score, 6) DESC", "page_id")

IDF = "ln(1 + (n_docs - df + 0.5D) / (df + 0.5D))"


def bm25(idf: str = IDF, k1: float = K1, b: float = B) -> str:
    """Compute the BM25 score from the ``df``, ``n_docs``, ``dl`` and ``avgdl`` columns.

    A term occurs at most once per film and field, so the term frequency is always 1.
    """
    return f"({idf} / (1 + {k1}D * ({1 - b}D + {b}D * dl / avgdl)))"
