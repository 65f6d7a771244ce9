"""Text classifiers: linear models over hashed tokens.

Feature hashing keeps the model size independent of the vocabulary size, so it is safe to broadcast to every task.
"""

from pyspark.ml import Estimator
from pyspark.ml.classification import LogisticRegression, NaiveBayes
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr, lit

from creditroll.functions.cast import cast_section, extract_mentions_with_context
from creditroll.functions.infobox import has_infobox
from creditroll.functions.sqltext import find_all, let, quote_all
from creditroll.functions.wikitext import prose
from creditroll.learning.holdout import ModelResult, is_held_out
from creditroll.model import MENU_FIELDS
from creditroll.operators.requests import chosen_requests, distinct_requests
from creditroll.plans.scratch import materialize
from creditroll.plans.sizing import repartition_if_small

# Common words suffice to classify prose and mentions. A search field often depends on one rare name,
# so that model needs more hash buckets.
N_FEATURES = 2**13
N_SEARCH_FEATURES = 2**16
CONTEXT_WORDS = 5

_MAX_ITERATIONS = 12
_REG_PARAM = 0.001
_SMOOTHING = 0.2
_TOKEN_PATTERN = r"[\p{L}\p{M}\p{Nd}]++|==++|[#&:%*?]"


def _extract_unigrams_and_bigrams(text: str) -> str:
    bigrams = "zip_with(said, slice(said, 2, size(said)), (word, next) -> concat_ws(' ', word, coalesce(next, '$')))"
    return let(
        "said", find_all(f"lower({text})", _TOKEN_PATTERN), f"concat(said, {bigrams})"
    )


def _predict_class_probabilities(
    examples: DataFrame, estimator: Estimator, n_classes: int, n_features: int
) -> DataFrame:
    """Fit on non-test rows that have a ``target``, then score all rows, replacing ``tokens`` with ``probabilities``."""
    hashing_tf = HashingTF(
        inputCol="tokens", outputCol="features", numFeatures=n_features, binary=True
    )
    features_df = materialize(hashing_tf.transform(examples).drop("tokens"), "examples")
    train_df = features_df.filter("target IS NOT NULL AND NOT is_test")
    class_counts = dict(train_df.groupBy("target").count().take(n_classes))
    if len(class_counts) < 2:
        # A classifier needs at least two classes, so fall back to Laplace-smoothed class priors.
        probabilities = [
            (class_counts.get(target, 0) + 1) / (sum(class_counts.values()) + n_classes)
            for target in range(n_classes)
        ]
        return features_df.withColumn("probabilities", lit(probabilities))
    scored = (
        estimator.fit(train_df)
        .transform(features_df)
        .withColumn("of_seen", vector_to_array("probability"))
    )
    # The model only scores classes present in the training data; all others get probability 0.
    probabilities = (
        (
            f"of_seen[{sorted(class_counts).index(target)}]"
            if target in class_counts
            else "0"
        )
        for target in range(n_classes)
    )
    return scored.selectExpr(
        *features_df.columns, f"array({', '.join(probabilities)}) AS probabilities"
    )


def _fit_binary_classifier(examples: DataFrame, n_features: int) -> ModelResult:
    """Fit and evaluate a logistic regression, replacing ``tokens`` with the ``probability`` that ``label`` is true."""
    passthrough_cols = [column for column in examples.columns if column != "tokens"]
    estimator = LogisticRegression(
        labelCol="target",
        maxIter=_MAX_ITERATIONS,
        regParam=_REG_PARAM,
        standardization=False,
    )
    scored = _predict_class_probabilities(
        examples.selectExpr("*", "int(label) AS target"), estimator, 2, n_features
    )
    predictions = scored.selectExpr(
        *passthrough_cols, "probabilities[1] AS probability"
    )
    test_df = predictions.filter("is_test AND label IS NOT NULL").selectExpr(
        "double(label) AS label", "probability"
    )
    n_rows, n_positive = test_df.selectExpr("count(*)", "count_if(label = 1)").first()
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="probability")
    auc = evaluator.evaluate(test_df) if 0 < n_positive < n_rows else None
    return ModelResult(
        predictions,
        {"test_rows": n_rows, "test_positives": n_positive, "area_under_roc": auc},
    )


def classify_film_pages(pages: DataFrame, n_features: int = N_FEATURES) -> ModelResult:
    """Predict the probability that each page is about a film, using only its prose.

    Labels come from the infobox. Templates are excluded from the features, so the model also detects film
    pages that have no infobox.
    """
    examples = pages.selectExpr(
        "page_id",
        f"{has_infobox('text')} AS label",
        f"{is_held_out('page_id')} AS is_test",
        f"{_extract_unigrams_and_bigrams(prose('text'))} AS tokens",
    )
    return _fit_binary_classifier(examples, n_features)


def _extract_positional_features(prefix: str, words: str) -> str:
    """Build word and capitalization features for one part of a mention, tagged with ``prefix`` and position."""
    return f"""flatten(transform({words}, (word, place) -> array(
        concat('{prefix}', place, ' ', word),
        concat('{prefix}', place, ' is lower ', word = lower(word)))))"""


def classify_cast_mentions(
    film_pages: DataFrame, n_features: int = N_FEATURES
) -> ModelResult:
    """Predict the probability that each cast mention names an actual cast member, using its context words.

    Labels come from the page's Cast section. Mentions on pages without one are scored but have a null label.
    """
    tokens = ", ".join(
        _extract_positional_features(prefix, words)
        for prefix, words in {
            "lead": "reverse(split(mention.lead, ' '))",
            "phrase": "split(mention.phrase, ' ')",
            "trail": "split(mention.trail, ' ')",
        }.items()
    )
    examples = (
        film_pages.selectExpr(
            "page_id", "text", f"{cast_section('text')}.actor AS listed"
        )
        .selectExpr(
            "page_id",
            "listed",
            f"posexplode({extract_mentions_with_context('text', CONTEXT_WORDS)}) AS (pos, mention)",
        )
        .selectExpr("*", "substring_index(mention.phrase, ' ', 2) AS actor")
        .selectExpr(
            "page_id",
            "pos",
            "actor",
            "if(size(listed) > 0, array_contains(listed, actor), NULL) AS label",
            f"{is_held_out('page_id')} AS is_test",
            f"concat({tokens}) AS tokens",
        )
    )
    return _fit_binary_classifier(examples, n_features)


def predict_search_field(
    requests: DataFrame, n_features: int = N_SEARCH_FEATURES
) -> ModelResult:
    """Predict the intended search field of each query, using the logged menu selections as labels."""
    fields = f"array({quote_all(MENU_FIELDS.values())})"
    # Suffix and term-count features help the model distinguish unseen names from unseen titles.
    features_expr = "concat(terms, transform(terms, term -> '-' || right(term, 3)), array('terms ' || size(terms)))"
    examples = chosen_requests(
        repartition_if_small(distinct_requests(requests)).filter(
            "query_text IS NOT NULL"
        )
    ).selectExpr(
        "request_id",
        "field AS label",
        f"int(array_position({fields}, field) - 1) AS target",
        f"{is_held_out('session_id')} AS is_test",
        f"{let('terms', _extract_unigrams_and_bigrams('query_text'), features_expr)} AS tokens",
    )
    estimator = NaiveBayes(labelCol="target", smoothing=_SMOOTHING)
    predictions = _predict_class_probabilities(
        examples, estimator, len(MENU_FIELDS), n_features
    ).selectExpr(
        "request_id",
        "label",
        "is_test",
        f"element_at({fields}, int(array_position(probabilities, array_max(probabilities)))) AS predicted",
    )
    label_stats = (
        predictions.groupBy("label")
        .agg(
            expr("count_if(NOT is_test) AS n_training"),
            expr("count_if(is_test) AS n_test"),
            expr("count_if(is_test AND predicted != label) AS n_errors"),
        )
        .orderBy(desc("n_training"), "label")
        .take(len(MENU_FIELDS))
    )
    metrics = {
        "test_rows": sum(row.n_test for row in label_stats),
        "errors": sum(row.n_errors for row in label_stats),
        "errors_of_commonest_field": sum(row.n_test for row in label_stats[1:]),
    }
    return ModelResult(predictions, metrics)
