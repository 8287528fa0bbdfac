"""Document fingerprinting by winnowing (Schleimer, Wilkerson and Aiken, SIGMOD 2003).

Implemented entirely with built-in column expressions, so it runs in the stage that reads the text,
with no Python worker and no shuffle.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_intersect,
    array_join,
    array_union,
    bitwise_not,
    ceil,
    coalesce,
    concat,
    element_at,
    flatten,
    greatest,
    least,
    lit,
    lower,
    regexp_extract_all,
    sequence,
    shiftleft,
    shiftrightunsigned,
    size,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from caretrail.llm.documents import text_or_empty

# Each Chinese or Japanese character is a word. Other words are delimited by whitespace and
# punctuation, in chunks of at most 24 characters so that text without spaces is still split.
_SEPARATORS = r"\x00-\x2f\x3a-\x60\x7b-\xbf\x{2000}-\x{206f}\x{3000}-\x{9fff}"
WORD_PATTERN = rf"[^{_SEPARATORS}]{{1,24}}+|[\x{{3040}}-\x{{9fff}}]"

# Spark copies an array on every append, so the rolling hash restarts after this many n-grams.
ROLLING_HASH_CHUNK_SIZE = 8

_POSITION_MASK = 2**31 - 1


def fingerprint_documents(
    docs: DataFrame, ngram_size: int = 5, window: int = 8
) -> DataFrame:
    """Return each row's ``doc_id`` and the ``fingerprint`` of its full text, using ``winnow``.

    Null and empty texts have an empty fingerprint. Rows with a null or duplicate id are preserved,
    extra columns are ignored, and empty input returns no rows.
    """
    return docs.select(
        "doc_id", winnow(text_or_empty(), ngram_size, window).alias("fingerprint")
    )


def winnow(text: Column, ngram_size: int = 5, window: int = 8) -> Column:
    """Return the selected word n-grams in order, each as its ``hash`` and word ``position``.

    The minimum of every ``window`` consecutive hashes is selected, taking the rightmost on a tie.
    Texts that share ``ngram_size + window - 1`` consecutive words are thus guaranteed to share a
    selected hash within that passage, and matches shorter than ``ngram_size`` words never count.
    Case, whitespace and punctuation are ignored. A text shorter than ``ngram_size`` words forms a
    single n-gram, and a null text or one without words has an empty fingerprint.

    With a full window, a short text would keep only one or two hashes, making its similarity all or
    nothing. The window is therefore capped at the n-gram count divided by ``window``, rounded up,
    so a text of up to ``window`` n-grams keeps them all. A narrower window selects a superset of
    the hashes that the full window would.
    """
    if not (1 <= ngram_size < 64 and window >= 1):
        raise ValueError("A gram has 1 to 63 words, and a window at least one gram")

    def build_fingerprint(words: Column) -> Column:
        minima = _evaluate_once(
            _rolling_hashes(words, ngram_size),
            lambda hashes: _window_minima(hashes, window),
        )
        return when(size(words) > 0, minima).otherwise(array())

    words = regexp_extract_all(lower(text), lit(WORD_PATTERN), 0)
    return _evaluate_once(
        transform(words, lambda word: xxhash64(word)), build_fingerprint
    )


def jaccard_similarity(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity of two fingerprints' hashes, or 1.0 if both are empty."""
    left, right = left["hash"], right["hash"]
    ratio = try_divide(
        size(array_intersect(left, right)), size(array_union(left, right))
    )
    return coalesce(ratio, lit(1.0))


def format_fingerprint(fingerprint: Column) -> Column:
    """Format a fingerprint as ``position:HASH`` entries, with the hashes in hexadecimal."""

    def format_entry(entry: Column) -> Column:
        return concat(entry["position"].cast("string"), lit(":"), F.hex(entry["hash"]))

    return array_join(transform(fingerprint, format_entry), " ")


def _rolling_hashes(words: Column, ngram_size: int) -> Column:
    """Compute the cyclic polynomial hash (Buzhash) of every n-gram.

    Each step rotates the hash, removes the outgoing word and adds the incoming one.
    """

    def compute_delta(outgoing: Column, incoming: Column) -> Column:
        return _rotate_left(outgoing, ngram_size).bitwiseXOR(incoming)

    def update(acc: Column, delta: Column) -> Column:
        return _rotate_left(acc, 1).bitwiseXOR(delta)

    def append_hash(hashes: Column, delta: Column) -> Column:
        return array_append(hashes, update(element_at(hashes, -1), delta))

    def hash_all_chunks(deltas: Column) -> Column:
        def hash_chunk(start: Column) -> Column:
            seed = aggregate(
                F.slice(words, start, ngram_size), lit(0).cast("long"), update
            )
            return aggregate(
                F.slice(deltas, start, ROLLING_HASH_CHUNK_SIZE - 1),
                array(seed),
                append_hash,
            )

        chunk_starts = sequence(lit(1), size(deltas) + 1, lit(ROLLING_HASH_CHUNK_SIZE))
        return flatten(transform(chunk_starts, hash_chunk))

    n_steps = greatest(size(words) - ngram_size, lit(0))
    outgoing = F.slice(words, 1, n_steps)
    incoming = F.slice(words, ngram_size + 1, n_steps)
    return _evaluate_once(zip_with(outgoing, incoming, compute_delta), hash_all_chunks)


def _window_minima(hashes: Column, window: int) -> Column:
    """Return the rightmost minimum hash of each sliding window, deduplicated by position.

    The sort key packs a hash's upper 33 bits and its inverted position into one integer. Each pass
    takes the minimum of two shorter windows, doubling their length up to the target width. That
    width grows gradually with text length, so texts of similar length stay comparable.
    """
    width = least(ceil(size(hashes) / window).cast("int"), lit(window))

    def to_sort_key(value: Column, position: Column) -> Column:
        return value.bitwiseOR(_POSITION_MASK).bitwiseXOR(position)

    def widen_windows(minima: Column, current_width: int) -> Column:
        step = greatest(least(lit(current_width), width - current_width), lit(0))

        def merge_windows(keys: Column) -> Column:
            n_windows = greatest(size(keys) - step, lit(1))
            left = F.slice(keys, 1, n_windows)
            right = F.slice(keys, -n_windows, n_windows)
            return zip_with(left, right, lambda a, b: least(a, b))

        return _evaluate_once(minima, merge_windows)

    def to_entry(key: Column) -> Column:
        position = bitwise_not(key).bitwiseAND(_POSITION_MASK).cast("int")
        return struct(hashes[position].alias("hash"), position.alias("position"))

    minima, current_width = transform(hashes, to_sort_key), 1
    while current_width < window:
        minima, current_width = widen_windows(minima, current_width), 2 * current_width
    return transform(array_distinct(minima), to_entry)


def _rotate_left(value: Column, n_bits: int) -> Column:
    return shiftleft(value, n_bits).bitwiseOR(shiftrightunsigned(value, 64 - n_bits))


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``func``.

    An expression referenced directly inside a lambda is re-evaluated for every array element.
    """
    return transform(array(value), func)[0]
