"""Resolve redirect pages and count credits by linked article."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from creditroll.functions import wikitext
from creditroll.functions.infobox import (
    has_infobox,
    extract_infobox_body,
    infobox_entries,
)
from creditroll.functions.sqltext import quote_all
from creditroll.model import ROLES
from creditroll.plans.scratch import materialize
from creditroll.plans.sizing import repartition_if_small
from creditroll.plans.skew import salted_join


def page_outline(pages: DataFrame, *extra_exprs: str) -> DataFrame:
    """Materialize ``page_id``, ``title``, the redirect ``target`` and any ``extra_exprs``, dropping the page text."""
    target_expr = f"{wikitext.extract_redirect_target('text')} AS target"
    return materialize(
        pages.selectExpr("page_id", "title", target_expr, *extra_exprs), "page-outline"
    )


def _build_title_lookup(outline: DataFrame) -> DataFrame:
    """Map each title (``target``) to its highest page id (``reached``) and whether that page is a redirect."""
    return outline.groupBy(expr("title AS target")).agg(
        expr("max(page_id) AS reached"),
        expr("max_by(target IS NOT NULL, page_id) AS redirects"),
    )


def _jump_pointers(pending_chains: DataFrame, all_chains: DataFrame) -> DataFrame:
    """Extend each pending chain with the chain computed so far for the redirect it currently points to."""
    next_chains = all_chains.selectExpr(
        "page_id AS reached", "struct(reached, hops, status) AS onward"
    )
    return salted_join(
        pending_chains, next_chains, ["reached"], salt_by="page_id"
    ).selectExpr(
        "page_id", "onward.reached", "hops + onward.hops AS hops", "onward.status"
    )


def follow_redirects(outline: DataFrame) -> DataFrame:
    """Resolve the redirects of a :func:`page_outline` by pointer jumping.

    Each iteration doubles the length of the pending chains, so a chain of n hops takes log n iterations.
    If any pending chain terminates, the shortest such chain completes in the next iteration. Once an
    iteration completes no chains, all remaining ones must therefore lead into cycles.
    """
    redirects = outline.filter("target IS NOT NULL").select("page_id", "target")
    first_hop = salted_join(
        redirects,
        _build_title_lookup(outline),
        ["target"],
        salt_by="page_id",
        how="left",
    ).selectExpr(
        "page_id",
        "reached",
        "1L AS hops",
        "CASE WHEN reached IS NULL THEN 'missing' WHEN NOT redirects THEN 'resolved' END AS status",
    )
    chains = materialize(first_hop, "redirects")
    completed_chains: list[DataFrame] = []
    prev_n_pending = None
    while True:
        completed_chains.append(chains.filter("status IS NOT NULL"))
        pending_chains = chains.filter("status IS NULL")
        all_chains = reduce(DataFrame.union, [*completed_chains, pending_chains])
        n_pending = pending_chains.count()
        if n_pending in (0, prev_n_pending):
            break
        chains = materialize(_jump_pointers(pending_chains, all_chains), "redirects")
        prev_n_pending = n_pending
    return all_chains.selectExpr(
        "page_id",
        "coalesce(status, 'loop') AS status",
        "if(status = 'resolved', reached, NULL) AS final_page_id",
        "int(if(status = 'resolved', hops, NULL)) AS hops",
    )


def resolve_redirects(pages: DataFrame) -> DataFrame:
    """Resolve each redirect to its final article, or flag its chain as 'missing' (broken) or 'loop' (cyclic)."""
    return follow_redirects(page_outline(pages))


def _crew_links_sql(text: str) -> str:
    """Build SQL for the distinct (role, target) pairs of the links in a film page's crew fields."""
    crew_entries = f"filter({infobox_entries(extract_infobox_body(text))}, entry -> entry.key IN ({quote_all(ROLES)}))"
    link_struct = f"named_struct('role', entry.key, 'target', {wikitext.extract_link_target('link')})"
    pairs = f"flatten(transform({crew_entries}, entry -> transform({wikitext.links('entry.value')}, link -> {link_struct})))"
    return f"if({has_infobox(text)}, array_distinct({pairs}), NULL)"


def credits_by_person_page(pages: DataFrame) -> DataFrame:
    """Count films per linked article and crew role, resolving redirects and ignoring link labels."""
    outline = page_outline(
        repartition_if_small(pages), f"{_crew_links_sql('text')} AS crew_links"
    )
    redirect_targets = follow_redirects(outline).selectExpr(
        "page_id AS reached", "final_page_id"
    )
    articles = (
        _build_title_lookup(outline)
        .join(redirect_targets, "reached", "left")
        .selectExpr("target", "if(redirects, final_page_id, reached) AS person_page_id")
    )
    film_counts = (
        salted_join(
            outline.selectExpr("page_id", "inline(crew_links)"),
            articles,
            ["target"],
            salt_by="page_id",
        )
        .groupBy("person_page_id", "role")
        .agg(expr("count(DISTINCT page_id) AS n_films"))
    )
    titles = outline.selectExpr("page_id AS person_page_id", "title AS person_title")
    return film_counts.join(titles, "person_page_id").select(
        "person_page_id", "role", "person_title", "n_films"
    )
