"""Temporal joins on links (foreign keys) between records, and finding when a data quality rule was violated.

A single record may be the target of a large share of all links, so every join on the link column is salted.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stratalog.functions.rows import (
    METADATA_COLUMNS,
    POSITION_COLUMNS,
    ColumnNames,
    quote_columns,
    union_by_name,
    escape_columns,
)
from stratalog.operators.history import row_history, with_validity_intervals
from stratalog.operators.skew import salt_column
from stratalog.operators.time_travel import get_live_rows, look_up_as_of, squash_changes
from stratalog.sources.workspace import materialize


def _alias_linked_columns(columns: ColumnNames, qualifier: str = "") -> list[str]:
    return [
        f"{qualifier}{quote_columns(name)} AS {quote_columns(f'linked_{name}')}"
        for name in columns
    ]


def as_of_link_join(
    log: DataFrame, key: str, link: str, columns: ColumnNames
) -> DataFrame:
    """Join each change with a non-null `link` to the linked record as of the end of the same version.

    `link_status` is `live`, `deleted` or `unknown`, and the `columns` of a live target are returned with the
    prefix `linked_`. Each (target, version) is looked up once per salt rather than once per referencing change.
    """
    changes = (
        get_live_rows(log)
        .where(F.isnotnull(link))
        .select(key, *POSITION_COLUMNS, link)
        .distinct()
        .withColumn("_salt", salt_column(log, [key, "_seq"]))
    )
    lookup_keys = (
        changes.select(link, "_version", "_salt")
        .distinct()
        .toDF(key, "_as_of", "_salt")
    )
    targets = squash_changes(log.select(key, *METADATA_COLUMNS, *columns), [key])
    target_states = look_up_as_of(lookup_keys, targets, [key]).select(
        key, "_as_of", "_salt", "_then"
    )
    join_keys = [link, "_version", "_salt"]
    return changes.join(target_states.toDF(*join_keys, "_then"), join_keys).selectExpr(
        *escape_columns([key, *POSITION_COLUMNS, link]),
        "CASE WHEN _then IS NULL THEN 'unknown' WHEN _then.state IS NULL THEN 'deleted' ELSE 'live' END AS link_status",
        "_then._version AS linked_version",
        *_alias_linked_columns(columns, "_then.state."),
    )


def _join_overlapping_intervals(
    history: DataFrame, key: str, link: str, columns: ColumnNames
) -> DataFrame:
    """Intersect each referencing row's validity interval with its target's. `least` ignores a null (open) end.

    Non-overlapping pairs are never generated. Each target's rows are numbered, and a sweep line over all interval
    bounds counts how many of them end by the time a referencing row starts and how many start before it ends.
    """
    join_keys = [link, "_salt"]
    sources = history.where(F.isnotnull(link)).withColumn(
        "_salt", salt_column(history, [key])
    )
    targets = history.selectExpr(
        f"{quote_columns(key)} AS {quote_columns(link)}",
        "_valid_from AS _target_from",
        "_valid_to AS _target_to",
        *_alias_linked_columns(columns),
    ).join(sources.select(*join_keys).distinct(), link)
    source_columns = [key, "_valid_from", "_valid_to", *columns]
    bounds = union_by_name(
        targets.selectExpr(
            *escape_columns(join_keys),
            "stack(2, _target_to, -1, _target_from, 1) AS (_at, _turn)",
        ),
        sources.selectExpr(
            *escape_columns([*join_keys, *source_columns]),
            "stack(2, _valid_from, 0, _valid_to, 0) AS (_at, _turn)",
        ),
    )
    sweep_window = Window.partitionBy(*join_keys).orderBy(
        F.asc_nulls_last("_at"), "_turn"
    )
    running_counts = {
        "_ended": F.expr("count_if(_turn < 0)").over(sweep_window),
        "_begun": F.expr("count_if(_turn > 0)").over(sweep_window),
    }
    numbered_targets = targets.withColumn(
        "_nth",
        F.count("*").over(Window.partitionBy(*join_keys).orderBy("_target_from")),
    )
    return (
        bounds.withColumns(running_counts)
        .where("_turn = 0")
        .groupBy(*join_keys, *source_columns)
        .agg(F.expr("min(_ended) + 1 AS _first"), F.max("_begun").alias("_last"))
        .where("_first <= _last")
        .withColumn("_nth", F.expr("explode(sequence(_first, _last))"))
        .join(numbered_targets, [*join_keys, "_nth"])
        .withColumns(
            {
                "_valid_from": F.greatest("_valid_from", "_target_from"),
                "_valid_to": F.least("_valid_to", "_target_to"),
            }
        )
        .select(
            key,
            "_valid_from",
            "_valid_to",
            link,
            *columns,
            *[f"linked_{name}" for name in columns],
        )
    )


def history_overlap_join(
    log: DataFrame, key: str, link: str, columns: ColumnNames
) -> DataFrame:
    """Join each record's `columns` to those of its linked record, for every interval in which neither changed."""
    history = materialize(
        row_history(log.select(key, *METADATA_COLUMNS, link, *columns), [key])
    )
    return _join_overlapping_intervals(history, key, link, columns)


def first_bad_version(
    log: DataFrame,
    key: str,
    rules: dict[str, Column],
    link_rules: dict[str, str] | None = None,
) -> DataFrame:
    """For each record that currently violates a rule, return the `since_version` at which the ongoing violation began.

    `rules` maps a rule name to a condition that is true for an invalid row. `link_rules` maps a rule name to a
    column that must be null or reference a live record. Absent records violate no rules. The log is materialized
    once for the link checks, so pass only the columns that the rules need.
    """
    link_rules = link_rules or {}
    intervals = materialize(with_validity_intervals(log, [key]))
    conditions = rules | {name: F.isnotnull(link) for name, link in link_rules.items()}
    is_live = F.expr("_op <> 'delete'")
    rule_checks = [
        F.struct(
            F.lit(name).alias("rule_name"),
            F.when(is_live & condition, False).otherwise(True).alias("_sound"),
        )
        for name, condition in conditions.items()
    ]
    check_results = intervals.select(
        key, "_valid_from", "_valid_to", F.inline(F.array(*rule_checks))
    )
    for name, link in link_rules.items():
        valid_link_intervals = _join_overlapping_intervals(
            get_live_rows(intervals), key, link, []
        ).drop(link)
        check_results = check_results.unionByName(
            valid_link_intervals.withColumns(
                {"rule_name": F.lit(name), "_sound": F.lit(True)}
            )
        )
    return (
        check_results.groupBy(key, "rule_name")
        .agg(
            F.expr(
                "coalesce(max(_valid_to) FILTER (WHERE _sound), min(_valid_from)) AS since_version"
            ),
            F.expr("bool_or(_sound AND _valid_to IS NULL) AS _sound_now"),
        )
        .where("NOT _sound_now")
        .drop("_sound_now")
    )
