"""Parsing of genetic search logs with the columns ``search_id``, ``line_no`` and ``line_text``.

A report spans several lines. Each line is keyed by the line number at which its report starts,
so a single aggregation both assembles reports and deduplicates rows. This needs no window
function and scales to logs of any length.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from foldsmith.functions.numbers import DECIMAL_PATTERN
from foldsmith.operators.grouping import aggregate
from foldsmith.operators.ordering import with_running_aggregates

# Format of each log line type: (prefix, value regex, suffix).
LINE_FORMATS = {
    "restart": ("=== ga seed : ", "[0-9]+", " ==="),
    "trial": ("self.fit : ", f"nan|{DECIMAL_PATTERN}", ""),
    "generation": ("=== generation : ", "[0-9]+", " ==="),
    "score": ("score : ", DECIMAL_PATTERN, ""),
    "cols": ("cols : [", ".*", "]"),
    "params": ("params : {", ".*", "}"),
}

# Line offset of each report field from the report's score line.
REPORT_OFFSETS = {"score": 0, "cols": 2, "params": 3}

# A failed trial is logged as nan and gets a null fitness.
FITNESS = "nanvl(trial, NULL)"

_TEXT_KINDS = ("cols", "params")
_IS_REPORT = "score IS NOT NULL AND cols IS NOT NULL AND params IS NOT NULL"
_LATEST_RESTART = (
    "IF(restart IS NULL, NULL, struct(line_no, try_cast(restart AS int) AS number))"
)


def parse_lines(log: DataFrame, kinds: Iterable[str]) -> DataFrame:
    """Parse the lines that fully match one of the given formats into one value column per format."""
    predicates, value_exprs = [], []
    for kind in kinds:
        prefix, pattern, suffix = LINE_FORMATS[kind]
        has_prefix = f"startswith(line_text, '{prefix}')"
        raw_value = f"substring(line_text, {len(prefix) + 1}, length(line_text) - {len(prefix + suffix)})"
        predicates.append(
            rf"{has_prefix} AND line_text RLIKE r'(?s)\A\Q{prefix}\E(?:{pattern})\Q{suffix}\E\z'"
        )
        value_exprs.append(
            f"IF({has_prefix}, {raw_value if kind in _TEXT_KINDS else f'try_cast({raw_value} AS double)'}, NULL) AS {kind}"
        )
    return log.filter(" OR ".join(predicates)).selectExpr(
        "* EXCEPT (line_text)", *value_exprs
    )


def reports(log: DataFrame) -> DataFrame:
    """Extract the complete reports, with columns and parameters converted to the job input format."""
    return (
        _parse_entries(log, REPORT_OFFSETS)
        .filter(_IS_REPORT)
        .selectExpr(
            "search_id",
            "line_no",
            "score",
            "replace(cols, ' ', '') AS cols_text",
            """translate(params, ": '", '=') AS param_text""",
        )
    )


def best_reports(reports_df: DataFrame) -> DataFrame:
    """Return the highest-scoring report of each search, breaking ties by earliest line."""
    best_sql = "min_by(struct(line_no, score, cols_text, param_text), struct(-score, line_no)) AS best"
    return aggregate(reports_df, ["search_id"], best_sql).select("search_id", "best.*")


def progress(log: DataFrame) -> DataFrame:
    """Return every trial with its number, its restart and the running maximum fitness."""
    lines = with_running_aggregates(
        _parse_entries(log, {"trial": 0, "restart": 0}).selectExpr(
            "*", f"{FITNESS} AS fitness"
        ),
        ["search_id"],
        ["line_no"],
        sums={"trials": "int(trial IS NOT NULL)"},
        maxima={"opened": _LATEST_RESTART, "best_so_far": "fitness"},
        sample_from=log,
    )
    return lines.filter("trial IS NOT NULL").selectExpr(
        "search_id",
        "line_no",
        "trials - 1 AS trial_no",
        "opened.number AS restart",
        "fitness",
        "best_so_far",
    )


def generation_trace(log: DataFrame) -> DataFrame:
    """Return one row per generation marker, aggregating the trials since the previous marker."""
    is_marker = "int(restart IS NOT NULL OR generation IS NOT NULL)"
    lines = with_running_aggregates(
        _parse_entries(log, {"trial": 0, "restart": 0, "generation": 0, "score": 1}),
        ["search_id"],
        ["line_no"],
        sums={"markers": is_marker},
        maxima={"opened": _LATEST_RESTART},
        sample_from=log,
    )
    segments = aggregate(
        lines.selectExpr(
            "*", f"markers - {is_marker} AS stretch", f"{FITNESS} AS fitness"
        ),
        ["search_id", "stretch"],
        "max(line_no) AS line_no",
        "max(opened.number) AS restart",
        "max(try_cast(generation AS int)) AS generation",
        "count(fitness) AS n_trials",
        "avg(fitness) AS mean_fitness",
        "max(fitness) AS max_fitness",
        "max(IF(generation IS NULL, NULL, score)) AS score",
        "count(generation) > 0 AS ends_generation",
    )
    return segments.filter("ends_generation").drop("stretch", "ends_generation")


def feature_agreement(log: DataFrame) -> DataFrame:
    """Count, per search and feature position, the restarts whose best report selected that feature."""
    entries = _parse_entries(log, {"restart": 0, **REPORT_OFFSETS}).filter(
        f"restart IS NOT NULL OR {_IS_REPORT}"
    )
    restart_line_exprs = {"opened_at": "IF(restart IS NULL, NULL, line_no)"}
    lines = with_running_aggregates(
        entries, ["search_id"], ["line_no"], maxima=restart_line_exprs, sample_from=log
    )
    best_per_restart = aggregate(
        lines.filter(f"opened_at IS NOT NULL AND {_IS_REPORT}"),
        ["search_id", "opened_at"],
        "max(score) AS score",
        "min_by(cols, struct(-score, line_no)) AS cols",
    )
    # Add sentinel position -1 to every best report; its count is the search's number of restarts.
    positions = "transform(regexp_extract_all(cols, '[0-9]+', 0), digits -> try_cast(digits AS int))"
    selected_features = best_per_restart.selectExpr(
        "search_id",
        "score",
        f"explode(array_union({positions}, array(-1))) AS feature_pos",
    )
    return (
        aggregate(
            selected_features,
            ["search_id", "feature_pos"],
            "count(*) AS n_selected",
            "avg(score) AS mean_score",
        )
        .selectExpr("*", "max(n_selected) OVER (PARTITION BY search_id) AS n_restarts")
        .filter("feature_pos >= 0")
        .select("search_id", "feature_pos", "n_selected", "n_restarts", "mean_score")
    )


def _parse_entries(log: DataFrame, offsets: Mapping[str, int]) -> DataFrame:
    """Return one row per search and starting line, with each field read from its line offset in ``offsets``."""
    offset_cases = " ".join(
        f"WHEN {kind} IS NOT NULL THEN {offset}" for kind, offset in offsets.items()
    )
    aligned_df = parse_lines(log, offsets).withColumn(
        "line_no", expr(f"line_no - CASE {offset_cases} END")
    )
    return aggregate(
        aligned_df,
        ["search_id", "line_no"],
        *(f"max({kind}) AS {kind}" for kind in offsets),
    )
