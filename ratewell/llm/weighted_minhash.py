"""Improved consistent weighted sampling (Ioffe, 2010).

Two weighted sets produce the same sample with probability equal to their weighted Jaccard similarity. Each feature's
random values are derived by hashing its key, so they are consistent across tasks without shared state.
"""

import numpy as np

from ratewell.llm.words import mix64

_DRAW_BATCH_SIZE = 2**13
_UNIFORMS_PER_DRAW = 5


def weighted_samples(
    keys: np.ndarray, weights: np.ndarray, n_samples: int
) -> np.ndarray:
    """Draw ``n_samples`` independent samples from 64-bit ``keys`` with positive ``weights``, as 64-bit hashes.

    If ``weights`` has multiple rows, each produces one row of samples using the same random values.
    """
    salts = (
        mix64(np.arange(1, _UNIFORMS_PER_DRAW * n_samples + 1, dtype=np.uint64))
        .astype(np.uint32)
        .reshape(_UNIFORMS_PER_DRAW, n_samples, 1)
    )
    log_weights = np.log(weights).astype(np.float32)[..., None, :]
    shape = (*weights.shape[:-1], n_samples)
    running_min = np.full(shape, np.inf, np.float32)
    samples = np.zeros(shape, np.uint64)
    indices = np.indices(shape)
    batch_size = max(1, _DRAW_BATCH_SIZE // n_samples)
    for start in range(0, len(keys), batch_size):
        key_hashes = mix64(keys[start : start + batch_size])
        uniform = _hash_to_uniform(key_hashes, salts)
        # ``r`` and ``c`` are Gamma(2, 1) distributed. ``level`` is the quantised log weight (``t`` in the paper).
        r = -np.log(uniform[0] * uniform[1])
        c = -np.log(uniform[2] * uniform[3])
        beta = uniform[4]
        level = np.floor(log_weights[..., start : start + batch_size] / r + beta)
        log_a = np.log(c) - r * (level - beta + 1)
        argmin = log_a.argmin(-1)
        is_new_min = (batch_min := log_a[*indices, argmin]) < running_min
        running_min[is_new_min] = batch_min[is_new_min]
        samples[is_new_min] = (
            key_hashes[argmin]
            + level[*indices, argmin].astype(np.int64).view(np.uint64)
        )[is_new_min]
    return mix64(samples)


def _hash_to_uniform(keys: np.ndarray, salts: np.ndarray) -> np.ndarray:
    """Hash each salt and pre-mixed key to a uniform value in the open interval (0, 1). Uses MurmurHash3 multipliers."""
    bits = keys.astype(np.uint32) ^ salts
    bits *= 0x85EBCA6B
    bits ^= bits >> 15
    bits += (keys >> 32).astype(np.uint32)
    bits *= 0xC2B2AE35
    bits ^= bits >> 13
    bits *= 0x85EBCA6B
    return ((bits >> 8) | 1).view(np.int32).astype(np.float32) * np.float32(2**-24)
