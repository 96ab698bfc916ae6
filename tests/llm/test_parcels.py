import numpy as np
import pyarrow as pa
import pytest

from tillworks.llm import parcels
from tillworks.llm.arrays import window_hashes
from tillworks.llm.parcels import RangeRouter, stable_sort, deserialize_parcels


@pytest.mark.parametrize("size", [4, 16, 50])
def test_range_router_scales_linearly_and_delivers_all_records_in_order(
    spark, monkeypatch, size
):
    monkeypatch.setattr(parcels, "FAN_OUT", 4)
    router = RangeRouter(range(0, 10 * size, 10))
    keys = np.arange(0, 10 * size, 5, dtype=np.uint64)
    sent = pa.concat_tables(
        router.packed(sender, [keys, np.full(len(keys), 2**40 + sender)])
        for sender in range(size)
    )
    received = router.relayed(spark.createDataFrame(sent)).toArrow()
    assert max(len(sent), len(received)) <= 4 * size
    for receiver in router.receivers.tolist():
        records = deserialize_parcels(
            received.filter(received["receiver"].to_numpy() == receiver)
        ).T.tolist()
        expected = [
            [key, 2**40 + sender]
            for key in (receiver, receiver + 5)
            for sender in range(size)
        ]
        assert sorted(records, key=lambda record: record[0]) == expected


def test_stable_sort_distinguishes_values_differing_in_low_bits():
    values = np.random.default_rng(0).choice(
        np.array([0, 1, 2**63, 2**63 + 1, 2**64 - 1], np.uint64), 1000
    )
    sorted_values, sort_indices = stable_sort(values)
    assert (sorted_values.tolist(), sort_indices.tolist()) == (
        sorted(values.tolist()),
        np.argsort(values, kind="stable").tolist(),
    )


@pytest.mark.parametrize("width", [1, 2, 4, 7, 50])
def test_window_hashes_match_iff_windows_are_equal(width):
    values = np.tile(np.random.default_rng(width).integers(1, 4, 9000, np.uint32), 4)
    padded = [*values.tolist(), *[0] * width]
    windows = [tuple(padded[start : start + width]) for start in range(len(values))]
    hashes = window_hashes(values, width).tolist()
    assert (
        len({*windows}) == len({*hashes}) == len({*zip(windows, hashes, strict=True)})
    )
