"""Keyed pseudorandom permutations of ``0 .. size - 1`` as column expressions.

A Feistel network permutes a domain of ``size`` rounded up to a perfect square. Out-of-range results are fed back
through the network until they are in range, known as cycle walking (Black and Rogaway, CT-RSA 2002).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from starmill.functions.arithmetic import trunc_div

FEISTEL_ROUNDS = 6


def permute(index: Column, size: Column, key: Column) -> Column:
    """Map ``index`` to its position in the permutation defined by ``key``. Null input returns null."""
    return _cycle_walk(index, size, key, backwards=False)


def unpermute(position: Column, size: Column, key: Column) -> Column:
    """Invert :func:`permute`, returning the index that maps to ``position``."""
    return _cycle_walk(position, size, key, backwards=True)


def _cycle_walk(start: Column, size: Column, key: Column, backwards: bool) -> Column:
    modulus = F.ceil(F.sqrt(size))

    def step_if_out_of_range(value: Column, _: Column) -> Column:
        return F.when(
            value >= size, _feistel_network(value, modulus, key, backwards)
        ).otherwise(value)

    def walk_into_range(value: Column) -> Column:
        # A walk visits each out-of-range value at most once, which bounds the number of iterations.
        iterations = F.sequence(F.lit(1), modulus * modulus - size)
        return F.when(
            value >= size, F.aggregate(iterations, value, step_if_out_of_range)
        ).otherwise(value)

    return F.transform(
        F.array(_feistel_network(start, modulus, key, backwards)), walk_into_range
    )[0]


def _feistel_network(
    value: Column, modulus: Column, key: Column, backwards: bool
) -> Column:
    def make_pair(left: Column, right: Column) -> Column:
        return F.struct(left.alias("left"), right.alias("right"))

    def round_function(round_index: Column, half: Column) -> Column:
        return F.pmod(F.xxhash64(key.cast("long"), round_index, half), modulus)

    def encrypt(pair: Column, round_index: Column) -> Column:
        return make_pair(
            pair["right"],
            F.pmod(pair["left"] + round_function(round_index, pair["right"]), modulus),
        )

    def decrypt(pair: Column, round_index: Column) -> Column:
        return make_pair(
            F.pmod(pair["right"] - round_function(round_index, pair["left"]), modulus),
            pair["left"],
        )

    rounds = F.lit(sorted(range(FEISTEL_ROUNDS), reverse=backwards))
    halves = make_pair(trunc_div(value, modulus), value % modulus)
    return F.aggregate(
        rounds,
        halves,
        decrypt if backwards else encrypt,
        lambda x: x["left"] * modulus + x["right"],
    )
