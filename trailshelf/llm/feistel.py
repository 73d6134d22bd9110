"""A keyed Feistel permutation of mixed-radix digits, as a Spark SQL expression.

Digits are an ``array<struct<value, radix>>``. Each round adds a SHA-256 keystream to one half, digit
by digit. The keystream is derived from the key and the other half, which is unchanged, so each round
is invertible and the result permutes exactly the values with these radices (Black and Rogaway, 2002).
"""

from __future__ import annotations

import hashlib

from trailshelf.llm.expressions import let

ROUNDS = 10


def digit(value: str, radix: str | int) -> str:
    """Build SQL for one digit struct, whose ``value`` ranges from 0 to ``radix`` - 1."""
    return f"named_struct('value', bigint({value}), 'radix', bigint({radix}))"


def permute(digits: str, key: str, tweak: str, inverse: bool = False) -> str:
    """Build SQL for the permuted values of the SQL variable ``digits``.

    ``tweak`` is a SQL string expression; each tweak selects a different permutation.
    """
    key_digest = hashlib.sha256(key.encode()).hexdigest()
    in_active_half = f"(2 * place < size({digits})) = (pass % 2 = 0)"
    other_half = f"array_join(transform(state, (value, place) -> if({in_active_half}, '', string(value))), ',')"
    keystream = "bigint(conv(left(sha2(concat(seed, place), 256), 12), 16, 10))"
    shifted = (
        f"pmod(value {'-' if inverse else '+'} {keystream}, {digits}[place].radix)"
    )
    round_sql = let(
        f"transform(state, (value, place) -> if({in_active_half}, {shifted}, value))",
        seed=f"left(sha2(concat_ws('|', '{key_digest}', {tweak}, pass, {other_half}), 256), 40)",
    )
    round_indices = (
        f"sequence({ROUNDS - 1}, 0)" if inverse else f"sequence(0, {ROUNDS - 1})"
    )
    return f"aggregate({round_indices}, cast({digits}.value AS array<bigint>), (state, pass) -> {round_sql})"
