"""Document fingerprinting by winnowing (Schleimer, Wilkerson and Aiken, 2003).

Implemented entirely as column expressions, with no shuffles or Python UDFs.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD_DELIMITER = r"[\x20\x09-\x0D]"
CHARACTER_DELIMITER = ""

_HASH_BITS = 64
_POSITION_MASK = (1 << 31) - 1


@dataclass(frozen=True)
class Winnower:
    """Selects the minimum of every ``window`` consecutive ``gram``-token hashes of a text.

    Two texts that share a run of :attr:`guarantee` tokens share a selected hash, whose positions
    locate the run in each text. Runs shorter than ``gram`` tokens never match. About
    ``2 / (window + 1)`` of the hashes are selected.

    Attributes:
        separator: the regex used to split text into tokens.
    """

    gram: int = 4
    window: int = 8
    separator: str = WORD_DELIMITER

    def __post_init__(self) -> None:
        if not 1 <= self.gram < _HASH_BITS or self.window < 1:
            raise ValueError(f"need 1 <= gram < {_HASH_BITS} and window >= 1")

    @property
    def guarantee(self) -> int:
        """The minimum match length, in tokens, that is guaranteed to be detected."""
        return self.gram + self.window - 1

    def with_fingerprints(self, docs: DataFrame) -> DataFrame:
        """Add or replace the ``fingerprint`` column, computed from ``text``.

        All rows and other columns are preserved; duplicate rows get identical fingerprints.
        """
        return docs.withColumn("fingerprint", self.fingerprint(F.col("text")))

    def fingerprint(self, text: Column) -> Column:
        """Return the selected n-grams as an array of 0-based token ``position`` and ``hash``.

        Ties within a window go to the rightmost hash. A text shorter than a window is treated as
        one window, and one shorter than an n-gram as one n-gram. A null text, or one without
        tokens, has an empty fingerprint. Runtime is linear in the length of the text.
        """
        return _let(self.gram_hashes(text), self._winnow)

    def gram_hashes(self, text: Column) -> Column:
        """Return the cyclic-polynomial rolling hash of the n-gram at each position.

        Advancing by one token rotates the hash by one bit, removes the oldest token and adds the
        new one. Array functions carry no state between elements, so this recurrence is evaluated
        in closed form.
        """
        tokens = F.array_remove(
            F.split(F.coalesce(text, F.lit("")), self.separator), ""
        )

        def hash_ngrams(token_hashes: Column) -> Column:
            def hash_ngram_at(first_hash: Column, position: Column) -> Column:
                ngram = [
                    first_hash,
                    *(F.get(token_hashes, position + i) for i in range(1, self.gram)),
                ]
                rotated = [
                    _rotate_left(token_hash, bits)
                    for bits, token_hash in enumerate(reversed(ngram))
                ]
                return reduce(lambda a, b: a.bitwiseXOR(b), rotated)

            def update_hash(acc: Column, token_hash: Column) -> Column:
                return _rotate_left(acc, 1).bitwiseXOR(token_hash)

            num_ngrams = F.size(token_hashes) - (self.gram - 1)
            full_text_hash = F.aggregate(
                token_hashes, F.lit(0).cast("bigint"), update_hash
            )
            return (
                F.when(
                    num_ngrams > 0,
                    F.transform(F.slice(token_hashes, 1, num_ngrams), hash_ngram_at),
                )
                .when(F.size(token_hashes) > 0, F.array(full_text_hash))
                .otherwise(token_hashes)
            )

        return _let(F.transform(tokens, lambda token: F.xxhash64(token)), hash_ngrams)

    def _winnow(self, ngram_hashes: Column) -> Column:
        """Select each window's minimum n-gram by leading hash bits, then by rightmost position."""

        def encode_sort_key(ngram_hash: Column, position: Column) -> Column:
            return ngram_hash.bitwiseOR(_POSITION_MASK) - position

        def decode_sort_key(sort_key: Column) -> Column:
            position = F.bitwise_not(sort_key).bitwiseAND(_POSITION_MASK).cast("int")
            return F.struct(
                position.alias("position"), F.get(ngram_hashes, position).alias("hash")
            )

        minima = F.transform(ngram_hashes, encode_sort_key)
        window_size = 1
        while window_size < self.window:
            step = min(window_size, self.window - window_size)
            minima = _let(minima, partial(_extend_window_minima, step))
            window_size = window_size + step
        num_windows = F.greatest(F.size(ngram_hashes) - (self.window - 1), F.lit(1))
        return F.transform(
            F.array_distinct(F.slice(minima, 1, num_windows)), decode_sort_key
        )


def jaccard_similarity(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity of two fingerprints' hashes, or 1.0 if both are empty."""
    intersection_size = F.size(F.array_intersect(left["hash"], right["hash"]))
    union_size = F.size(F.array_union(left["hash"], right["hash"]))
    return F.coalesce(F.try_divide(intersection_size, union_size), F.lit(1.0))


def format_fingerprint(fingerprint: Column) -> Column:
    """Format a fingerprint as space-separated hexadecimal ``position:HASH`` entries."""
    entries = F.transform(
        fingerprint,
        lambda entry: F.concat_ws(":", F.hex(entry["position"]), F.hex(entry["hash"])),
    )
    return F.array_join(entries, " ")


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Bind ``value`` once so that lambdas in ``body`` do not re-evaluate it for each element."""
    return F.get(F.transform(F.array(value), lambda bound: body(bound)), 0)


def _extend_window_minima(step: int, minima: Column) -> Column:
    """Extend sliding-window minima to windows that are ``step`` elements longer."""
    return F.transform(
        minima, lambda minimum, start: F.least(minimum, F.get(minima, start + step))
    )


def _rotate_left(value: Column, bits: int) -> Column:
    if bits == 0:
        return value
    return F.shiftleft(value, bits).bitwiseOR(
        F.shiftrightunsigned(value, _HASH_BITS - bits)
    )
