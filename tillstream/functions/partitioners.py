"""Hash functions for assigning message keys to partitions, as SQL over a binary expression."""

# MurmurHash2 constants used by Kafka producers.
_MURMUR2_SEED = 0x9747B28C
_MURMUR2_MULTIPLIER = 0x5BD1E995


def _multiply_sql(value: str) -> str:
    return f"(({value}) * {_MURMUR2_MULTIPLIER}L & {2**32 - 1}L)"


def _xor_shift_sql(value: str, shift: int) -> str:
    return f"({value} ^ shiftright({value}, {shift}))"


def murmur2(key: str) -> str:
    """Build SQL for a key's 32-bit MurmurHash2 with the sign bit cleared, emulating unsigned arithmetic in 64 bits."""
    length = f"length({key})"
    # ISO-8859-1 maps each byte to one character, so `reverse` can swap the byte order of a 4-byte word.
    word_bytes = (
        f"encode(reverse(decode(substring({key}, at, 4), 'ISO-8859-1')), 'ISO-8859-1')"
    )
    words = f"transform(sequence(1, {length} + 1, 4), at -> bigint(conv(hex({word_bytes}), 16, 10)))"
    mixed_word = _multiply_sql(_xor_shift_sql(_multiply_sql("word"), 24))
    # The last word holds the tail bytes, and is null if there are none.
    step = f"""if(state.remaining >= 4, {_multiply_sql("state.hash")} ^ {mixed_word},
                  coalesce({_multiply_sql("state.hash ^ word")}, state.hash))"""
    return f"""aggregate({words},
                         struct({_MURMUR2_SEED}L ^ {length} AS hash, {length} AS remaining),
                         (state, word) -> struct({step} AS hash, state.remaining - 4 AS remaining),
                         state -> {_xor_shift_sql(_multiply_sql(_xor_shift_sql("state.hash", 13)), 15)} & {2**31 - 1})"""


def xxhash(key: str) -> str:
    return f"xxhash64({key})"


PARTITIONERS = {"murmur2": murmur2, "xxhash": xxhash}
