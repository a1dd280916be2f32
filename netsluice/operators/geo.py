"""IP geolocation using a lookup table of address ranges."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from netsluice.functions.network import ADDRESS_BITS, ipv4_to_long
from netsluice.functions.times import hour_bucket
from netsluice.operators.ranges import (
    BLOCK_KEYS,
    explode_range_blocks,
    explode_point_blocks,
)
from netsluice.operators.rollups import flow_total_aggs, sum_columns
from netsluice.operators.skew import fits_broadcast, lookup
from netsluice.sources.scratch import materialize

UNKNOWN_COUNTRY = "unknown"

# Each /16 network has its own bucket width. There are at most 65,536 such networks.
_NETWORK_SIZE = 2**16
# Range boundaries are sorted separately within each /8 network.
_REGION_BITS = 24


class GeoIpIndex:
    """Maps an IP address to the location of the narrowest range containing it; ties go to the lowest `range_id`.

    Ranges may nest and overlap. They are resolved once into non-overlapping segments, which are
    bucketed by address. Each network has about as many buckets as segments, so a lookup is an
    equi-join that typically checks a few segments, and at most 256.
    `attributes` maps each output column name to an expression over `ranges`.
    """

    def __init__(self, ranges: DataFrame, attributes: Mapping[str, Column]):
        self._buckets = materialize(
            _explode_to_buckets(_split_into_segments(ranges, attributes))
        )
        self._broadcast = fits_broadcast(self._buckets.count())
        self._attributes = list(attributes)

    def locate(self, df: DataFrame, ip_col: str, prefix: str = "") -> DataFrame:
        """Add location columns, named with `prefix`, for the dotted-quad IP in `ip_col`; null if no range matches."""
        ip_number = F.col("_number")
        keyed = (
            df.withColumn("_number", ipv4_to_long(ip_col))
            .withColumn("_network", _align_down(ip_number, F.lit(_NETWORK_SIZE)))
            .join(
                F.broadcast(self._buckets.select("_network", "_step").distinct()),
                "_network",
                "left",
            )
            .withColumn(
                "_bucket",
                _align_down(ip_number, F.coalesce("_step", F.lit(_NETWORK_SIZE))),
            )
        )
        attributes = [F.col(name).alias(prefix + name) for name in self._attributes]
        segments = self._buckets.select("_bucket", "_first", "_last", *attributes)
        in_segment = ip_number.between(F.col("_first"), F.col("_last"))
        if self._broadcast:
            segments = F.broadcast(segments.withColumnRenamed("_bucket", "_filed_in"))
            geolocated = keyed.join(
                segments, (F.col("_bucket") == F.col("_filed_in")) & in_segment, "left"
            )
        else:
            geolocated = lookup(keyed, segments, ["_bucket"], condition=in_segment)
        return geolocated.select(
            *df.columns, *(prefix + name for name in self._attributes)
        )


def _align_down(number: Column, step: Column) -> Column:
    """Round `number` down to a multiple of `step`, which must be a power of two."""
    return number.bitwiseAND(-step)


def _explode_to_buckets(segments: DataFrame) -> DataFrame:
    """Explode segments into one row per overlapping bucket. Networks and buckets are keyed by their first address."""
    network = F.col("_network")
    size = F.lit(_NETWORK_SIZE)
    step = F.col("_step")
    segment_count = F.count("*").over(Window.partitionBy("_region", network))
    # Round the segment count up to a power of two.
    bucket_count = 2 ** (F.length(F.bin(2 * segment_count - 1)) - 1)
    first = F.greatest("_first", network)
    last = F.least("_last", network + size - 1)
    return (
        segments.withColumn(
            "_network",
            F.explode(F.sequence(_align_down(F.col("_first"), size), "_last", size)),
        )
        .withColumn("_step", (size / bucket_count).cast("long"))
        .withColumn(
            "_bucket", F.explode(F.sequence(_align_down(first, step), last, step))
        )
    )


def _split_into_segments(
    ranges: DataFrame, attributes: Mapping[str, Column]
) -> DataFrame:
    """Split the address space at range boundaries and assign each covered segment its narrowest matching range."""
    width = (F.col("last_addr") - F.col("first_addr")).alias("_width")
    candidate = F.struct(
        width,
        F.col("range_id").alias("_id"),
        *(value.alias(name) for name, value in attributes.items()),
    )
    candidates = explode_range_blocks(
        ranges.withColumn("claim", candidate), "first_addr", "last_addr", ADDRESS_BITS
    )
    best_per_block = candidates.groupBy(*BLOCK_KEYS).agg(F.min("claim").alias("claim"))

    regions = ranges.sparkSession.range(
        0, 2**ADDRESS_BITS, 2**_REGION_BITS, numPartitions=1
    )
    boundaries = ranges.select(
        F.explode(F.array("first_addr", F.col("last_addr") + 1)).alias("_first")
    ).union(regions)
    segment_starts = (
        explode_point_blocks(boundaries.distinct(), "_first", ADDRESS_BITS)
        .join(best_per_block, BLOCK_KEYS, "left")
        # Keep one row per boundary even if no range matches, because it ends the previous segment.
        .filter(F.isnotnull("claim") | (F.col("level") == 0))
        .groupBy("_first")
        .agg(F.min("claim").alias("claim"))
        .withColumn("_region", F.shiftright("_first", _REGION_BITS))
    )
    next_boundary = F.lead("_first").over(
        Window.partitionBy("_region").orderBy("_first")
    )
    last = F.coalesce(next_boundary - 1, F.col("_first").bitwiseOR(2**_REGION_BITS - 1))
    covered = segment_starts.withColumn("_last", last).filter(F.isnotnull("claim"))
    return covered.select(
        "_region", "_first", "_last", *(f"claim.{name}" for name in attributes)
    )


def build_country_index(ranges: DataFrame) -> GeoIpIndex:
    """Build an index that looks up `country` by IP address."""
    return GeoIpIndex(ranges, {"country": F.col("country")})


def with_source_country(flows: DataFrame, countries: GeoIpIndex) -> DataFrame:
    """Add `src_country`, which is never null."""
    return countries.locate(flows, "src_ip", "src_").withColumn(
        "src_country", _country_or_unknown("src_country")
    )


def geo_traffic(
    flows: DataFrame, ranges: DataFrame, cell_degrees: int = 5
) -> DataFrame:
    """Aggregate traffic by source grid cell. Sources that cannot be geolocated are grouped under null coordinates."""
    has_coordinates = F.isnotnull("latitude") & F.isnotnull("longitude")
    cell = {
        name: F.when(
            has_coordinates,
            (F.floor(F.col(coordinate) / cell_degrees) * cell_degrees).cast("int"),
        )
        for name, coordinate in (("lat_cell", "latitude"), ("lon_cell", "longitude"))
    }
    sources = flows.groupBy("src_ip").agg(
        F.count("*").alias("flow_count"), F.sum("bytes").alias("total_bytes")
    )
    geolocated = GeoIpIndex(ranges, cell).locate(sources, "src_ip")
    return geolocated.groupBy(*cell).agg(
        *sum_columns("flow_count"),
        F.count("*").alias("sources"),
        *sum_columns("total_bytes"),
    )


def country_matrix(flows: DataFrame, countries: GeoIpIndex) -> DataFrame:
    """Aggregate traffic by source and destination country, with each pair's share of the source country's bytes."""
    geolocated = countries.locate(
        countries.locate(flows, "src_ip", "src_"), "dst_ip", "dst_"
    )
    country_pairs = geolocated.groupBy(
        _country_or_unknown("src_country"), _country_or_unknown("dst_country")
    ).agg(F.count("*").alias("flow_count"), *flow_total_aggs())
    sent_bytes = F.sum("total_bytes").over(Window.partitionBy("src_country"))
    return country_pairs.withColumn(
        "byte_share", F.try_divide("total_bytes", sent_bytes)
    )


def country_rollup(flows: DataFrame, countries: GeoIpIndex) -> DataFrame:
    """Aggregate bytes, packets and latest event time by hour and source country."""
    geolocated = countries.locate(flows, "src_ip")
    grouped = geolocated.groupBy(
        hour_bucket("ts").alias("hour_start"), _country_or_unknown("country")
    )
    return grouped.agg(*flow_total_aggs(), F.max("ts").alias("last_seen"))


def _country_or_unknown(name: str) -> Column:
    return F.coalesce(name, F.lit(UNKNOWN_COUNTRY)).alias(name)
