"""Shuffle records in serialized batches (parcels) when one row per record would be too expensive.

Records are columnar: one unsigned integer array per field, all of equal length. One parcel per sender-receiver pair
would make the row count quadratic in the data size, so each sender emits at most `FAN_OUT` parcels. With more receivers
than that, a parcel covers a range of them, and further shuffles merge and repartition the parcels of adjacent senders.
"""

import math
from collections.abc import Sequence
from functools import reduce
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillworks.llm.arrays import lengths_to_bounds

FAN_OUT = 512
PARCEL_SCHEMA = "receiver long, sender long, parcel binary"


class RangeRouter:
    """Range-partitions records by key (their first field), using the sorted `receivers` as inclusive lower bounds.

    Senders are numbered from 0. Records with the same key arrive in sender order.
    """

    def __init__(self, receivers: Sequence[int]) -> None:
        self.receivers = np.array(receivers, np.uint64)
        self._hops = next(hops for hops in count(1) if FAN_OUT**hops >= len(receivers))
        self._fan_out = min(math.ceil(len(receivers) ** (1 / self._hops)), FAN_OUT)

    def rank(self, receiver: int) -> int:
        return int(np.searchsorted(self.receivers, np.uint64(receiver)))

    def packed(
        self, sender: int, records: Sequence[np.ndarray], hop: int = 1
    ) -> pa.Table:
        """Serialize records into `PARCEL_SCHEMA` rows. The records must already be sorted by key."""
        splits = self.receivers[:: self._fan_out ** (self._hops - hop)]
        keys = records[0]
        start, end = (
            np.searchsorted(splits, keys[[0, -1]], "right") - [1, 0]
            if len(keys)
            else (0, 0)
        )
        bounds = np.append(np.searchsorted(keys, splits[start:end]), len(keys))
        destinations = splits[start:end][np.diff(bounds) > 0].astype(np.int64)
        parcels = pa.array(
            (
                _serialize_parcels(records, np.unique(bounds).tolist())
                if len(keys)
                else []
            ),
            pa.binary(),
        )
        return pa.table(
            {
                "receiver": destinations,
                "sender": np.full(len(destinations), sender),
                "parcel": parcels,
            }
        )

    def relayed(self, parcels: DataFrame) -> DataFrame:
        """Run the remaining shuffle hops so that each parcel holds records for a single `receiver`."""
        return reduce(self._relayed_once, range(2, self._hops + 1), parcels)

    def _relayed_once(self, parcels: DataFrame, hop: int) -> DataFrame:
        def forward(group: pa.Table) -> pa.Table:
            return self.packed(
                group["relay"][0].as_py(), sort_records(deserialize_parcels(group)), hop
            )

        relays_df = parcels.selectExpr("*", f"sender div {self._fan_out} as relay")
        return relays_df.groupBy("receiver", "relay").applyInArrow(
            forward, PARCEL_SCHEMA
        )


def _serialize_parcels(records: Sequence[np.ndarray], bounds: list[int]) -> list[bytes]:
    """Serialize one parcel per range in `bounds` using frame-of-reference encoding.

    The header holds the record and field counts, the field minimums and the field byte widths. Each field follows as
    offsets from its minimum, stored at that width.
    """
    mins = [int(field.min()) for field in records]
    fields = [field - base for field, base in zip(records, mins, strict=True)]
    fields = [
        field.astype(np.min_scalar_type(field.max()), copy=False) for field in fields
    ]
    layout = np.array(
        [len(fields), *mins, *(field.itemsize for field in fields)], np.uint64
    )
    return [
        b"".join(
            [
                np.uint64(end - start).tobytes(),
                layout,
                *(field[start:end] for field in fields),
            ]
        )
        for start, end in pairwise(bounds)
    ]


def deserialize_parcels(rows: pa.Table) -> np.ndarray:
    """Deserialize one or more `PARCEL_SCHEMA` rows into records, ordered by sender."""
    parcels = rows["parcel"].to_numpy()[np.argsort(rows["sender"].to_numpy())]
    sizes, field_counts = np.array(
        [np.frombuffer(parcel, np.int64, 2) for parcel in parcels]
    ).T
    records = np.empty((field_counts[0], sizes.sum()), np.uint64)
    for parcel, (start, end) in zip(
        parcels, pairwise(lengths_to_bounds(sizes).tolist()), strict=True
    ):
        header = np.frombuffer(parcel, np.uint64, 2 + 2 * len(records))
        offset = header.nbytes
        for field, base, width in zip(
            records,
            header[2 : -len(records)],
            header[-len(records) :].tolist(),
            strict=True,
        ):
            np.add(
                np.frombuffer(parcel, f"u{width}", end - start, offset),
                base,
                out=field[start:end],
            )
            offset += width * (end - start)
    return records


def sort_records(records: Sequence[np.ndarray]) -> list[np.ndarray]:
    """Sort records by their first field, preserving the order of ties."""
    keys, order = stable_sort(records[0])
    return [keys, *(field[order] for field in records[1:])]


def stable_sort(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Stable-sort unsigned integers and return the sorted values with their original indices.

    Sorting the high bits with the index packed into the low bits is many times faster than `argsort`. The result is at
    least nearly sorted, so the `argsort` fallback is cheap.
    """
    index_bits = len(values).bit_length()
    order = values >> max(int(values.max(initial=0)).bit_length() + index_bits - 64, 0)
    order <<= index_bits
    order |= np.arange(len(values), dtype=np.uint64)
    order.sort()
    order &= 2**index_bits - 1
    order = order.view(np.int64)
    values = values[order]
    if (values[1:] >= values[:-1]).all():
        return values, order
    refined_order = np.argsort(values, kind="stable")
    return values[refined_order], order[refined_order]
