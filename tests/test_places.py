from ipaddress import IPv4Address
from random import Random

import pytest

from netsluice.operators.geo import build_country_index
from netsluice.schemas import GEO_RANGE
from tests.support import assert_same_rows

MAX_IPV4_ADDRESS = 2**32 - 1


@pytest.mark.parametrize("broadcast", [True, False])
def test_geo_lookup_selects_narrowest_matching_range(spark, request, broadcast):
    if not broadcast:
        request.getfixturevalue("as_if_large")
    rng = Random(9)
    nested = [(2**31 - 3 * step, 2**31 + step) for step in range(150)]
    starts = [
        rng.choice([0, 2**24 - 900, 2**30]) + rng.randrange(2_000) for _ in range(200)
    ]
    overlapping = [
        (first, first + rng.choice([-1, 0, 7, 7, 300, 70_000])) for first in starts
    ]
    bounds = (
        nested
        + overlapping
        + [(2**31, MAX_IPV4_ADDRESS), (MAX_IPV4_ADDRESS, MAX_IPV4_ADDRESS)]
    )
    ranges = [
        (range_id, first, max(0, last), f"range {range_id}", None, None, None)
        for range_id, (first, last) in enumerate(bounds)
    ]

    def lookup_country(address):
        matches = [
            (last - first, range_id, country)
            for range_id, first, last, country, *_ in ranges
            if first <= address <= last
        ]
        return min(matches)[2] if matches else None

    addresses = {
        bound + offset for pair in bounds for bound in pair for offset in (-1, 0, 1)
    }
    expected = [
        (str(IPv4Address(address)), lookup_country(address))
        for address in addresses
        if 0 <= address <= MAX_IPV4_ADDRESS
    ]
    hosts_df = spark.createDataFrame([row[:1] for row in expected], "ip string")
    assert_same_rows(
        build_country_index(spark.createDataFrame(ranges, GEO_RANGE)).locate(
            hosts_df, "ip"
        ),
        expected,
    )
