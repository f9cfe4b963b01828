"""Feature binning for tree training: convert encoded rows to bin indices (``cells``), one byte per feature."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from staygauge.operators.encoding import Encoding

MAX_BINS = 256


@dataclass(frozen=True)
class Binning:
    """Maps encoded features to bin indices, using ``cuts`` as the bin edges of numeric features.

    Indicators are mutually exclusive, so up to ``bins`` - 1 are bundled into one feature, where 0 means none is set.
    """

    cuts: Sequence[Sequence[float]]
    indicator_counts: Sequence[int]
    bins: int

    @classmethod
    def of(cls, encoding: Encoding, bins: int) -> "Binning":
        """Build a binning from the encoding, evenly downsampling its cut points if they exceed what ``bins`` allows."""
        if not 2 <= bins <= MAX_BINS:
            raise ValueError(f"Trees need from 2 to {MAX_BINS} bins")

        def downsample_cuts(cuts: Sequence[float]) -> Sequence[float]:
            return (
                cuts
                if len(cuts) < bins
                else [cuts[i * (len(cuts) + 1) // bins - 1] for i in range(1, bins)]
            )

        return cls(
            [downsample_cuts(code.cuts) for code in encoding.scalars],
            encoding.indicator_counts,
            bins,
        )

    def _bundles(self) -> Iterator[tuple[int, int, int]]:
        """Yield (encoded column index, first indicator index, indicator count) for each feature bundle."""
        for column, count in enumerate(self.indicator_counts, len(self.cuts)):
            for start in range(0, count, self.bins - 1):
                yield column, start, min(self.bins - 1, count - start)

    @property
    def widths(self) -> np.ndarray:
        """The number of encoded features that each tree feature represents."""
        return np.array([1] * len(self.cuts) + [size for _, _, size in self._bundles()])

    @property
    def sizes(self) -> np.ndarray:
        """The number of bins for each tree feature."""
        return (
            np.array(
                [len(cuts) for cuts in self.cuts]
                + [size for _, _, size in self._bundles()]
            )
            + 1
        )

    @property
    def code_places(self) -> np.ndarray:
        """The index of the encoded source column for each tree feature."""
        return np.array(
            [*range(len(self.cuts)), *(column for column, _, _ in self._bundles())]
        )

    @property
    def is_category(self) -> np.ndarray:
        return np.arange(len(self.widths)) >= len(self.cuts)

    def cells(self, codes: np.ndarray) -> np.ndarray:
        bins = [
            np.searchsorted(cuts, codes[:, column])
            for column, cuts in enumerate(self.cuts)
        ]
        for column, start, size in self._bundles():
            offset = codes[:, column] - start
            bins.append(np.where((offset >= 0) & (offset < size), offset + 1, 0))
        return np.column_stack([feature.astype(np.uint8) for feature in bins])

    def gains(self, nodes: np.ndarray) -> np.ndarray:
        """Sum the split gain (error reduction) of the given nodes for each encoded feature."""
        widths = self.widths
        splits = nodes[nodes["left"] > 0]
        feature_indices = (
            (np.cumsum(widths) - widths)[splits["feature"]]
            + np.maximum(splits["low"], 1)
            - 1
        )
        return np.bincount(feature_indices, splits["gain"], minlength=widths.sum())


def normalise_gains(gains: np.ndarray) -> list[float]:
    return (gains / (gains.sum() or 1.0)).tolist()


def pack_bins(binned: np.ndarray) -> pa.Array:
    """Pack each row's bin indices into a single binary value."""
    packed = pa.Array.from_buffers(
        pa.binary(binned.shape[1]), len(binned), [None, pa.py_buffer(binned.tobytes())]
    )
    return packed.cast(pa.binary())


def unpack_bins(packed: pa.Array) -> np.ndarray:
    """Unpack binary values into a matrix of bin indices. Requires at least one row."""
    width = len(packed[0].as_py())
    fixed = packed.cast(pa.binary(width))
    return np.frombuffer(
        fixed.buffers()[1], np.uint8, len(fixed) * width, fixed.offset * width
    ).reshape(-1, width)
