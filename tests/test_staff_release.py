"""Attempts to work out hidden sums of the staff release (all numbers made up)."""

import itertools
import random

import pytest
from cadastro.plans.staff import ALL, declared_staff_release, staff_totals

MINIMUM = 3


def published(leaves: dict) -> dict:
    """All sums of a small table: row -> the leaves in it."""
    rows = {}
    for leaf in leaves:
        u, m, p = leaf
        for row in ((u, m, p), (u, m, ALL), (u, ALL, p), (u, ALL, ALL), (ALL, ALL, p), (ALL, ALL, ALL)):
            rows.setdefault(row, []).append(leaf)
    return rows


def unknown(leaves: dict, rows: dict, hidden: set) -> set:
    """Hidden rows that differ in some other table with the same shown sums.

    If there is such a table, there is one in which no cell differs by more than 1.
    """
    shown, names, free = [rows[r] for r in rows if r not in hidden], list(leaves), set()
    for change in itertools.product(*[(0, 1) if leaves[x][1] == 0 else (0, 1, -1) for x in names]):
        by = dict(zip(names, change))
        if all(sum(by[x] for x in s) == 0 for s in shown):
            free |= {r for r in hidden if sum(by[x] for x in rows[r])}
    return free


def test_release_shows_counts_and_true_sums(spark, data_root, tmp_path):
    base = f"{data_root}/odd"
    true = {tuple(r)[:3]: tuple(r)[3:] for r in staff_totals(spark, base).collect()}
    got = {tuple(r)[:3]: tuple(r)[3:] for r in declared_staff_release(spark, base, out_dir=f"{tmp_path}/out").collect()}
    assert got.keys() == true.keys() and true[ALL, ALL, ALL][0] > 100
    for row, (n, staff) in got.items():
        assert n == true[row][0] and staff in (None, true[row][1]) and (n >= MINIMUM or staff is None)
    assert sum(s is not None for _, s in got.values()) > 20
