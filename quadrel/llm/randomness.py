"""Statistical randomness tests for short strings.

A string's encoding is inferred as the smallest alphabet containing all its characters. Four nearly independent
tests then check the null hypothesis that the characters are i.i.d. uniform over that alphabet:

- a chi-squared test on character class frequencies (digits, uppercase, lowercase and symbols);
- a chi-squared test on character frequencies within each class;
- a runs test on character classes, since words and numbers produce too few runs;
- a serial correlation test on the characters' indices within their classes, which detects sequences.
"""

import math
from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits

import numpy as np

from quadrel.llm.batches import parent_indices

# Alphabets used to encode keys and tokens, smallest first.
ENCODINGS = {
    "decimal": digits,
    "hex": digits + "abcdef",
    "upper_hex": digits + "ABCDEF",
    "base32": ascii_uppercase + "234567",
    "base36": digits + ascii_lowercase,
    "upper_base36": digits + ascii_uppercase,
    "base62": digits + ascii_letters,
    "base64": digits + ascii_letters + "+/",
    "base64url": digits + ascii_letters + "-_",
}
NO_ENCODING = len(ENCODINGS)
CHARACTER_CLASSES = (digits, ascii_uppercase, ascii_lowercase, "+/-_")
TESTS = ("class_uniformity", "character_uniformity", "runs", "serial_correlation")

_N_CLASSES = len(CHARACTER_CLASSES)
_MAX_CLASS_SIZE = 32


class RandomnessTests:
    """Vectorised randomness tests. Reuse one instance per task to avoid rebuilding the lookup tables."""

    def __init__(self):
        self._class_of = np.zeros(256, np.int64)
        self._spelt_by = np.full(256, 1 << NO_ENCODING, np.uint16)
        self._class_sizes = np.zeros((len(ENCODINGS), _N_CLASSES))
        self._place_in_class = np.zeros((len(ENCODINGS), 256), np.int64)
        self._standard_place = np.zeros((len(ENCODINGS), 256))
        for encoding, alphabet in enumerate(ENCODINGS.values()):
            for class_id, characters in enumerate(CHARACTER_CLASSES):
                if codes := [
                    ord(character) for character in characters if character in alphabet
                ]:
                    ranks = np.arange(len(codes))
                    self._class_of[codes], self._class_sizes[encoding, class_id] = (
                        class_id,
                        len(codes),
                    )
                    self._spelt_by[codes] |= 1 << encoding
                    self._place_in_class[encoding, codes] = ranks
                    self._standard_place[encoding, codes] = (
                        ranks - ranks.mean()
                    ) / ranks.std()
        self._deviations = np.linspace(-8, 36, 4_401)
        self._log_tails = np.log(
            [math.erfc(z_score / math.sqrt(2)) / 2 for z_score in self._deviations]
        )

    def encodings(self, codes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return each string's encoding index, or ``NO_ENCODING``. ``codes`` holds the concatenated strings."""
        encoding_masks = np.bitwise_and.reduceat(
            self._spelt_by.take(codes), offsets[:-1]
        )
        return np.bitwise_count((encoding_masks & -encoding_masks) - 1).astype(np.int64)

    def log_p_values(
        self, codes: np.ndarray, offsets: np.ndarray, encodings: np.ndarray
    ) -> np.ndarray:
        """Return log p-values of shape ``(len(TESTS), n_strings)``. Each string needs an encoding and length >= 2."""
        string_indices = parent_indices(offsets)
        lengths = np.diff(offsets)
        n_strings = len(encodings)
        lookup_indices = encodings[string_indices] * 256 + codes
        class_ids = self._class_of.take(codes)
        class_bins = string_indices * _N_CLASSES + class_ids
        class_sizes = self._class_sizes[encodings]
        class_counts = (
            np.bincount(class_bins, minlength=n_strings * _N_CLASSES)
            .reshape(-1, _N_CLASSES)
            .astype(float)
        )

        expected = (
            lengths[:, None] * class_sizes / class_sizes.sum(axis=1, keepdims=True)
        )
        class_chi2 = ((class_counts - expected) ** 2 / np.maximum(expected, 1e-12)).sum(
            axis=1
        )

        char_bins = class_bins * _MAX_CLASS_SIZE + self._place_in_class.take(
            lookup_indices
        )
        sum_squares = np.bincount(
            class_bins, np.bincount(char_bins)[char_bins], n_strings * _N_CLASSES
        )
        char_chi2 = (
            sum_squares.reshape(-1, _N_CLASSES)
            * class_sizes
            / np.maximum(class_counts, 1)
            - class_counts
        ).sum(axis=1)

        n_runs = np.add.reduceat(
            np.diff(class_bins, prepend=-1) != 0, offsets[:-1], dtype=np.int64
        )

        standardised_ranks = self._standard_place.take(lookup_indices)
        lag_products = standardised_ranks * np.roll(standardised_ranks, 1)
        lag_products[offsets[:-1]] = 0
        correlation = np.add.reduceat(lag_products, offsets[:-1]) / np.sqrt(lengths - 1)

        return np.stack(
            [
                self._chi_squared(class_chi2, (class_sizes > 0).sum(axis=1) - 1),
                self._chi_squared(
                    char_chi2, ((class_sizes - 1) * (class_counts > 0)).sum(axis=1)
                ),
                self._two_sided(_runs_z_score(n_runs, class_counts)),
                self._two_sided(correlation),
            ]
        )

    def _chi_squared(self, statistics: np.ndarray, dof: np.ndarray) -> np.ndarray:
        """Return log p-values from the Wilson-Hilferty approximation, or 0 where there are no degrees of freedom."""
        variance = 2 / (9 * np.maximum(dof, 1))
        z_scores = (np.cbrt(statistics / np.maximum(dof, 1)) - 1 + variance) / np.sqrt(
            variance
        )
        return np.interp(z_scores, self._deviations, self._log_tails) * (dof > 0)

    def _two_sided(self, z_scores: np.ndarray) -> np.ndarray:
        return np.interp(
            np.abs(z_scores), self._deviations, self._log_tails
        ) + math.log(2)


def combine_p_values(log_p_values: np.ndarray) -> np.ndarray:
    """Combine each column into one p-value with Fisher's method: uniform for random strings, near 0 otherwise."""
    neg_log_sum = -log_p_values.sum(axis=0)
    return np.exp(-neg_log_sum) * sum(
        neg_log_sum**power / math.factorial(power) for power in range(len(log_p_values))
    )


def _runs_z_score(n_runs: np.ndarray, class_counts: np.ndarray) -> np.ndarray:
    """Return the z-score of the run count relative to random permutations of the same characters."""
    n, sum_squares, sum_cubes = (
        np.sum(class_counts**power, axis=1) for power in (1, 2, 3)
    )
    variance = (
        sum_squares * (sum_squares + n * (n + 1)) - 2 * n * sum_cubes - n**3
    ) / (n * n * (n - 1))
    return (n_runs - (n + 1 - sum_squares / n)) / np.sqrt(np.maximum(variance, 1e-3))
