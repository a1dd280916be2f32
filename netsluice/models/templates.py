"""Mine recurring message templates from logs and flag those associated with an incident."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from netsluice.functions.times import as_utc
from netsluice.operators.rollups import sum_columns
from netsluice.operators.skew import lookup
from netsluice.sources.scratch import materialize

WILDCARD = "<*>"

# Patterns for text that is always variable, mapped to their replacements. Applied in order.
_MASKS = {
    r"\x1b\[[0-9;]*m": "",
    r"(?i)\b\w*trace_id=\w*": "",
    r"\d{4}-\d\d-\d\d[T ]\d\d:\d\d(?::\d\d(?:[.,]\d+)?)?(?:Z|[+-]\d\d:\d\d)?": "<TIME>",
    r"\b\d{1,3}(?:\.\d{1,3}){3}(?::\d+)?\b": "<IP>",
    r"\b\d+(?:\.\d+)?\b": "<NUM>",
    r"\b(?=[^\W\d]*+\d)\w{4,}": "<ID>",
}

# Split JSON fields and key=value pairs into key and value tokens, which are then mined like any others.
_SEPARATORS = {r'"\s*:': ": ", "=": "= ", r'\\?"|[{},]': " "}

# Severity levels are never wildcarded, so a message logged at a new level always yields a new template.
_SEVERITY = (
    r"(?i)^\W*(trace|debug|info|notice|warn|warning|error|critical|fatal|panic)\W*$"
)


def mine_templates(
    logs: DataFrame,
    incident_start: datetime,
    min_variants: int = 5,
    rare_share: float = 0.001,
    surge_factor: float = 3.0,
) -> DataFrame:
    """Return one row per message template, with an example and entry counts before and since `incident_start`.

    Every entry counts towards exactly one template. `status` is the first match among: `quiet`
    (absent during the incident), `new` (absent from the baseline), `rare` (less than `rare_share` of
    baseline entries), `surging` (`lift`, the ratio of incident share to baseline share, is at least
    `surge_factor`) and `usual`.
    """
    in_incident = F.col("ts") >= as_utc(incident_start)
    masked_messages = materialize(
        _with_masked_tokens(logs)
        .groupBy("shape")
        .agg(
            F.count_if(~in_incident).alias("baseline_entries"),
            F.count_if(in_incident).alias("incident_entries"),
            F.min("ts").alias("first_seen"),
            F.max("ts").alias("last_seen"),
            F.min("line").alias("example"),
        )
        .withColumn("shape_id", F.unhex(F.md5("shape")))
    )

    def mask_variable(token: Column, position: Column) -> Column:
        return F.when(F.array_contains("variable", position), WILDCARD).otherwise(token)

    templates = (
        masked_messages.join(
            _find_variable_positions(masked_messages, min_variants), "shape_id", "left"
        )
        .groupBy(
            F.array_join(F.transform(F.split("shape", " "), mask_variable), " ").alias(
                "template"
            )
        )
        .agg(
            F.sum(F.col("baseline_entries") + F.col("incident_entries")).alias(
                "entries"
            ),
            *sum_columns("baseline_entries", "incident_entries"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
            F.min("example").alias("example"),
        )
    )
    baseline_share, incident_share = (
        F.try_divide(name, masked_messages.select(F.sum(name)).scalar())
        for name in ("baseline_entries", "incident_entries")
    )
    status = (
        F.when(F.col("incident_entries") == 0, "quiet")
        .when(F.col("baseline_entries") == 0, "new")
        .when(baseline_share < rare_share, "rare")
        .when(F.col("lift") >= surge_factor, "surging")
        .otherwise("usual")
    )
    return templates.withColumn(
        "lift", F.try_divide(incident_share, baseline_share)
    ).withColumn("status", status)


def _with_masked_tokens(logs: DataFrame) -> DataFrame:
    """Add `shape`: the entry's tokens with numbers masked and repeated lines (as in stack traces) deduplicated."""
    text = F.coalesce("line", F.lit(""))
    for pattern, replacement in (_MASKS | _SEPARATORS).items():
        text = F.regexp_replace(text, pattern, replacement)
    single_line = F.array_join(F.array_distinct(F.split(text, "\n")), " ")
    return logs.withColumn("shape", F.trim(F.regexp_replace(single_line, r"\s+", " ")))


def _find_variable_positions(
    masked_messages: DataFrame, min_variants: int
) -> DataFrame:
    """Return, for each masked message, the positions of parameters that no mask matched, such as names.

    A slot is keyed by message length, token position and the two adjacent tokens. It is treated as
    a parameter if at least `min_variants` distinct tokens occur in it.
    """
    slot_keys = ["length", "position", "before", "after"]
    tokens, padding = F.col("word"), F.lit("")
    occurrences = (
        masked_messages.select("shape_id", F.split("shape", " ").alias("word"))
        .filter(F.size(tokens) > 1)
        .withColumn("length", F.size(tokens))
        .withColumn("before", F.slice(F.array_prepend(tokens, padding), 1, "length"))
        .withColumn("after", F.slice(F.array_append(tokens, padding), 2, "length"))
        .select(
            "shape_id",
            "length",
            F.posexplode(F.arrays_zip("before", "word", "after")).alias(
                "position", "span"
            ),
        )
        .select("shape_id", "length", "position", "span.*")
        .filter(~tokens.rlike(_SEVERITY))
    )
    variant_counts = occurrences.groupBy(*slot_keys).agg(
        F.count_distinct("word").alias("variants")
    )
    parameters = lookup(
        occurrences,
        variant_counts.filter(F.col("variants") >= min_variants),
        slot_keys,
        "left_semi",
    )
    return parameters.groupBy("shape_id").agg(
        F.collect_list("position").alias("variable")
    )
