"""A building block for long SQL expressions."""

from __future__ import annotations


def let(body: str, /, **values: str) -> str:
    """SQL for ``body`` with each name bound to its value. Later values may use earlier names.

    Each value is computed exactly once. A column alias would not promise that: the optimizer may
    inline it into a lambda, which then computes it again for every element of an array.
    """
    for name, value in reversed(values.items()):
        body = f"transform(array({value}), {name} -> {body})[0]"
    return body
