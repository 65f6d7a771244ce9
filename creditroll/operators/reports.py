"""Parse, look up and audit the blocks of saved credit reports."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from creditroll.functions.sqltext import let
from creditroll.functions.text import (
    INLINE_WHITESPACE,
    after,
    substring_before,
    title_key,
    trim,
)
from creditroll.model import ROLES
from creditroll.operators.titles import join_requests
from creditroll.plans.ordering import first_per_group
from creditroll.sources.reports import (
    CREDIT_SEPARATOR,
    split_report_values,
    parse_blocks_with_offsets,
)

_TITLE_KEY = f"{title_key('title')} AS title_key"

# A block's credits, sorted by role and line number. Lines without the separator get an empty name and are dropped.
_SORTED_CREDITS = rf"""sort_array(filter(
    transform(split(block, '\n'), (line, line_no) -> named_struct(
        'role', {trim(substring_before("line", CREDIT_SEPARATOR), INLINE_WHITESPACE)},
        'line_no', line_no,
        'name', {trim(after("line", CREDIT_SEPARATOR), INLINE_WHITESPACE)})),
    credit -> credit.line_no > 0 AND credit.name != ''))"""


def parse_report_credits(blocks: DataFrame) -> DataFrame:
    """Return one row per credit line, numbered within its block and role. Names keep any leftover markup.

    Lines are grouped by role within each block's row to avoid a shuffle.
    """
    group_starts = "array_compact(transform(credits, (credit, at) -> if(credit.role = get(credits, at - 1).role, NULL, at)))"
    role_groups = """transform(starts, (at, role_no) -> named_struct(
        'role', credits[at].role,
        'names', slice(credits, at + 1, coalesce(get(starts, role_no + 1), size(credits)) - at).name))"""
    credits_by_role = let(
        "credits", _SORTED_CREDITS, let("starts", group_starts, role_groups)
    )
    return (
        blocks.selectExpr("file_id", "block_no", "title", f"inline({credits_by_role})")
        .selectExpr("*", "posexplode(names) AS (pos, name)")
        .select("file_id", "block_no", "role", "pos", "title", "name")
    )


def collect_credits(credits: DataFrame) -> DataFrame:
    """Aggregate ``role, pos, name`` rows into one ordered array per crew role.

    The remaining columns identify the film, so a group is never larger than one film's credits.
    """
    group_keys = [
        column for column in credits.columns if column not in ("role", "pos", "name")
    ]
    return (
        credits.groupBy(*group_keys)
        .agg(expr("sort_array(collect_list(struct(pos, role, name))) AS credits"))
        .selectExpr(
            *group_keys,
            *(
                f"filter(credits, credit -> credit.role = '{role}').name AS {role}"
                for role in ROLES
            ),
        )
    )


def lookup_blocks(requests: DataFrame, blocks: DataFrame) -> DataFrame:
    """Join each request to the latest block for its title. ``found`` is false if there is no such block."""
    keyed_blocks = blocks.selectExpr(_TITLE_KEY, "file_id", "file", "place", "block")
    latest_blocks = first_per_group(
        keyed_blocks, ["title_key"], ["file_id DESC", "file DESC", "place DESC"]
    )
    return join_requests(requests, latest_blocks, "left").selectExpr(
        "request_id", "block IS NOT NULL AS found", "file_id", "block AS answer"
    )


def lookup_directory_entries(requests: DataFrame, offsets: DataFrame) -> DataFrame:
    """Return each distinct requested title's entry from the latest directory that lists it."""
    requested_entries = offsets.join(
        requests.selectExpr(_TITLE_KEY).distinct(), "title_key", "left_semi"
    )
    return first_per_group(requested_entries, ["title_key"], ["file_id DESC"])


def resolve_entry_blocks(entries: DataFrame, report_files: DataFrame) -> DataFrame:
    """Add the ``block`` at each entry's title and byte offset, or null. Only referenced reports are parsed."""
    referenced_files = report_files.join(
        entries.select("file_id").distinct(), "file_id", "left_semi"
    )
    blocks = parse_blocks_with_offsets(
        split_report_values(referenced_files)
    ).selectExpr(_TITLE_KEY, "file_id", "byte_offset", "block")
    return entries.join(blocks, ["title_key", "file_id", "byte_offset"], "left")


def classify_requests(requests: DataFrame, resolved_entries: DataFrame) -> DataFrame:
    """Classify each request as 'found', 'stale' or 'unknown' using the output of :func:`resolve_entry_blocks`."""
    status_expr = "CASE WHEN block IS NOT NULL THEN 'found' WHEN file_id IS NOT NULL THEN 'stale' ELSE 'unknown' END"
    return join_requests(requests, resolved_entries, "left").selectExpr(
        "request_id",
        f"{status_expr} AS status",
        "file_id",
        "byte_offset",
        "block AS answer",
    )


def audit_offsets(offsets: DataFrame, blocks: DataFrame) -> DataFrame:
    """Reconcile each saved byte offset with the actual offset of that title's last block in the file."""
    actual_offsets = blocks.groupBy("file_id", expr(_TITLE_KEY)).agg(
        expr("max(byte_offset) AS true_offset")
    )
    return (
        offsets.withColumnRenamed("byte_offset", "saved_offset")
        .join(actual_offsets, ["file_id", "title_key"], "full")
        .selectExpr(
            "*",
            """CASE
                WHEN saved_offset IS NULL THEN 'unlisted'
                WHEN true_offset IS NULL THEN 'no_block'
                WHEN saved_offset = true_offset THEN 'ok'
                ELSE 'wrong'
            END AS status""",
        )
    )
