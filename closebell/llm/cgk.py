"""Locality-sensitive hashing (LSH) for edit distance, using the CGK random walk and coordinate sampling.

At each step, the embedding (Chakraborty, Goldenberg and Koucký, 2016) emits the symbol at a cursor, and a hash of the
symbol and step determines whether the cursor advances. After an edit, the cursors in two similar strings drift until
they realign on matching text, so a small edit distance maps to a small Hamming distance. Following Zhang and Zhang
(2017), several walks are generated and each is sampled several times. A key samples nearby coordinates because, when
all edits shift the text in one direction (e.g. deletions), the cursors only realign for a few steps at a time.
"""

from dataclasses import dataclass
from itertools import product

import numpy as np

from closebell.llm.batches import ODD_MULTIPLIER

SAMPLINGS_PER_WALK = 8
STEPS_PER_KEY = 16
CALIBRATION_PAIRS = 400
WALKS_PER_BATCH = 4
MAX_WALKS = 1_024
# Index shift that each edit type applies to the text after it: insertions, substitutions, deletions, and a mix.
EDIT_KINDS = ((-1,), (0,), (1,), (-1, 0, 1))
PLACEMENTS = ("random", "even", "bunched", "leading")


@dataclass(frozen=True)
class KeyScheme:
    """Random LSH parameters for one window width: a hash multiplier per step and walk, and each key's sampled steps."""

    multipliers: np.ndarray
    sampled_steps: np.ndarray

    @classmethod
    def draw(
        cls, width: int, n_walks: int, n_coordinates: int, rng: np.random.Generator
    ) -> "KeyScheme":
        """Generate walks long enough to cover a window, spreading each key's coordinates over a random walk segment."""
        n_steps = 2 * width
        span = min(2 * width, STEPS_PER_KEY)
        starts = rng.integers(0, n_steps - span + 1, (n_walks, SAMPLINGS_PER_WALK))
        jittered_offsets = np.arange(n_coordinates)[:, None, None] + rng.random(
            (n_coordinates, *starts.shape)
        )
        multipliers = rng.integers(0, 1 << 32, (n_steps, n_walks), np.uint32) | 1
        return cls(
            multipliers,
            starts + (jittered_offsets * span / n_coordinates).astype(np.intp),
        )

    @classmethod
    def calibrate(
        cls, width: int, n_edits: int, n_coordinates: int, recall: float
    ) -> "KeyScheme":
        """Add walks until enough edited windows share a key with their originals, for every edit type and placement.

        Each sample's miss rate must be at most half of what ``recall`` allows, leaving a margin for sampling noise.
        """
        rng = np.random.default_rng(width)
        patterns = list(product(EDIT_KINDS, PLACEMENTS))
        samples = hashes_to_symbols(
            rng.integers(
                0,
                1 << 64,
                (len(patterns), CALIBRATION_PAIRS, width + n_edits),
                np.uint64,
            )
        )
        edited = np.vstack(
            [
                _apply_random_edits(rows, width, *pattern, rng)
                for rows, pattern in zip(samples, patterns)
            ]
        )
        originals = np.vstack(samples)[:, :width]
        schemes = []
        matched = np.zeros(len(edited), bool)
        while matched.reshape(len(patterns), -1).mean(axis=1).min() < (1 + recall) / 2:
            if len(schemes) * WALKS_PER_BATCH >= MAX_WALKS:
                raise ValueError(
                    f"{MAX_WALKS} walks do not reach recall {recall} at {n_edits} edits in {width} words."
                )
            schemes.append(
                scheme := cls.draw(width, WALKS_PER_BATCH, n_coordinates, rng)
            )
            unmatched = np.flatnonzero(~matched)
            keys, is_informative = scheme.item_keys(originals[unmatched])
            matched[unmatched] = (
                is_informative & (keys == scheme.keys(edited[unmatched]))
            ).any(axis=0)
        return cls(
            np.hstack([s.multipliers for s in schemes]),
            np.hstack([s.sampled_steps for s in schemes]),
        )

    def embed(self, windows: np.ndarray) -> np.ndarray:
        """Return the windows' CGK embeddings, shaped (steps, walks, windows). Cursors stop at the padding symbol 0."""
        padded = np.pad(windows, ((0, 0), (0, 1))).ravel()
        embeddings = np.empty((*self.multipliers.shape, len(windows)), np.uint32)
        cursors = np.tile(
            np.arange(len(windows)) * (windows.shape[1] + 1),
            (self.multipliers.shape[1], 1),
        )
        for step_symbols, multipliers in zip(embeddings, self.multipliers):
            padded.take(cursors, out=step_symbols, mode="wrap")
            cursors += (step_symbols * multipliers[:, None]) >> 31
        return embeddings

    def keys(self, windows: np.ndarray) -> np.ndarray:
        """Return one column of 64-bit LSH keys per window. Keys from different samplings do not match each other."""
        return self._sample(self.embed(windows))

    def item_keys(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return ``keys`` and a mask of the informative ones. Keys sampled mostly from padding would match any text."""
        embeddings = self.embed(windows)
        middle = embeddings[
            self.sampled_steps[(len(self.sampled_steps) - 1) // 2],
            np.arange(embeddings.shape[1])[:, None],
        ]
        return self._sample(embeddings), middle.reshape(-1, len(windows)) != 0

    def _sample(self, embeddings: np.ndarray) -> np.ndarray:
        walk_ids = np.arange(embeddings.shape[1])[:, None]
        keys = (
            np.arange(walk_ids.size * SAMPLINGS_PER_WALK, dtype=np.uint64).reshape(
                -1, SAMPLINGS_PER_WALK, 1
            )
            << 32
        )
        for steps in self.sampled_steps:
            keys = (keys ^ embeddings[steps, walk_ids]) * ODD_MULTIPLIER
        return keys.reshape(-1, embeddings.shape[2])


def hashes_to_symbols(hashes: np.ndarray) -> np.ndarray:
    """Convert word hashes to nonzero 32-bit symbols."""
    return (hashes >> 32).astype(np.uint32) | 1


def _apply_random_edits(
    rows: np.ndarray,
    width: int,
    edit_kinds: tuple[int, ...],
    placement: str,
    rng: np.random.Generator,
) -> np.ndarray:
    """Return the first ``width`` symbols of each row after applying ``rows.shape[1] - width`` random edits to them."""
    n_edits = rows.shape[1] - width
    indices = np.arange(rows.shape[1])
    edit_positions = {
        "random": np.sort(rng.integers(0, width, (n_edits, len(rows))), axis=0),
        "even": (np.arange(n_edits)[:, None] + rng.random(len(rows)))
        * width
        // max(n_edits, 1),
        "bunched": np.arange(n_edits)[:, None]
        + rng.integers(0, width - n_edits + 1, len(rows)),
        "leading": np.arange(n_edits)[:, None] + np.zeros(len(rows)),
    }[placement]
    for position in edit_positions[::-1, :, None]:
        shift = rng.choice(edit_kinds, (len(rows), 1))
        rows = np.take_along_axis(
            rows,
            np.clip(indices + shift * (indices >= position), 0, indices[-1]),
            axis=1,
        )
        new_symbols = hashes_to_symbols(
            rng.integers(0, 1 << 64, (len(rows), 1), np.uint64)
        )
        rows = np.where((indices == position) & (shift <= 0), new_symbols, rows)
    return rows[:, :width]
