"""Find the dominant frequency of a uniformly sampled signal."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

# Magnitudes within this relative tolerance are tied (e.g. every bin of an impulse). Ties go to the lowest bin.
_TIE_TOLERANCE = 1e-9


def _dominant_bins(blocks: pa.Array) -> pa.Array:
    samples = blocks.flatten().to_numpy().reshape(len(blocks), -1)
    half_length = samples.shape[1] / 2
    # Subtracting a constant offset affects only bin 0 and keeps DC rounding error out of the other bins.
    magnitudes = np.abs(np.fft.rfft(samples - samples[:, :1]))[
        :, 1 : int(np.ceil(half_length))
    ]
    peak_indices = np.argmax(
        magnitudes >= (1 - _TIE_TOLERANCE) * magnitudes.max(axis=1, keepdims=True),
        axis=1,
    )
    amplitudes = magnitudes[np.arange(len(peak_indices)), peak_indices] / half_length
    return pa.StructArray.from_arrays(
        [pa.array(peak_indices + 1), pa.array(amplitudes)], ["bin", "amplitude"]
    )


def dominant_bin(samples: Column) -> Column:
    """Return the `bin` and `amplitude` of the largest FFT component, excluding the DC and Nyquist bins.

    All input arrays must have the same length.
    """
    return F.arrow_udf(_dominant_bins, "bin bigint, amplitude double")(samples)
