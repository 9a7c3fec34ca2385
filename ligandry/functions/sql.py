"""Helpers for building Spark SQL expressions."""

from collections.abc import Iterable


def let(name: str, value: str, body: str) -> str:
    """Evaluate ``value`` once and bind it to ``name`` inside ``body``.

    A column alias is not enough: Spark may inline it into a lambda and evaluate it per element.
    """
    return f"transform(array({value}), {name} -> {body})[0]"


def let_many(*, body: str, **bindings: str) -> str:
    """Nest several ``let`` bindings, each of which may reference earlier ones."""
    for name, value in reversed(bindings.items()):
        body = let(name, value, body)
    return body


def iterate_until(name: str, *, start: str, is_done: str, step: str) -> str:
    """Update the state bound to ``name`` with ``step`` until ``is_done`` is true.

    Spark can only fold over arrays. Nested folds of increasing length give an effectively unlimited
    number of iterations, with few no-op iterations after completion.
    """
    for level in range(3):
        inner_lambda = f"({name}, turn{level}) -> IF({is_done}, {name}, {step})"
        step = f"aggregate(array_repeat(0, n_turns), {name}, {inner_lambda})"
    outer_lambda = f"({name}, n_turns) -> IF({is_done}, {name}, {step})"
    return f"aggregate(array(4, 32, 1024, {2**20}), {start}, {outer_lambda})"


def array_sum(array: str, name: str, term: str, zero: str = "0") -> str:
    """Sum ``term`` over an array, binding each element to ``name``."""
    return f"aggregate({array}, {zero}, (so_far, {name}) -> so_far + {term})"


def double(value: float) -> str:
    return f"{float(value)!r}D"


def constant_array(values: Iterable[float | None], element_type: str = "BIGINT") -> str:
    """Build a constant array from one string literal, since long argument lists are slow to plan."""
    return (
        f"try_cast(split('{','.join(map(str, values))}', ',') AS ARRAY<{element_type}>)"
    )


def is_present(number: str) -> str:
    """Check that a number is not null, NaN or infinite. Spark orders NaN above infinity."""
    return f"({number} IS NOT NULL AND {number} > double('-inf') AND {number} < double('inf'))"


def finite_or_null(number: str) -> str:
    """Cast a number to double, replacing NaN and infinity with null."""
    return f"IF({is_present(number)}, double({number}), NULL)"


def all_finite(numbers: Iterable[str]) -> str:
    return " AND ".join(map(is_present, numbers))


def utc_date(timestamp: str) -> str:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return f"date_from_unix_date(int(floor(unix_seconds({timestamp}) / 86400)))"
