"""Households against union-find, with addresses shared by very many customers and long chains."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from airtime.operators.components import connected_components
from airtime.operators.households import contact_households
from airtime.plans import jobs
from airtime.sources.readers import Tables
from airtime.sources.schemas import CUSTOMER_CONTACTS
from tests.conftest import tables_dir


def united(keys: dict[int, list]) -> dict[int, int]:
    """Smallest customer reachable over shared keys."""
    parent = {c: c for c in keys}

    def top(c):
        while parent[c] != c:
            parent[c] = c = parent[parent[c]]
        return c

    first = {}
    for customer, mine in keys.items():
        for key in mine:
            a, b = top(customer), top(first.setdefault(key, customer))
            parent[max(a, b)] = min(a, b)
    return {c: top(c) for c in keys}


def keys_of(row) -> list:
    text = lambda value: " ".join((value or "").lower().split())
    address = tuple(map(text, (row.primary_address1, row.primary_address2, row.primary_city, row.primary_state, row.primary_zip5)))
    out = [text(row.primary_email)] if text(row.primary_email) else []
    return out + ([address] if address[0] and address[4] else [])


def check(contacts):
    rows = contacts.collect()
    expected = united({r.customer_id: keys_of(r) for r in rows})
    members = Counter(expected.values())
    got = contact_households(contacts).collect()
    assert len(got) == len(rows)
    assert {r.customer_id: (r.household_id, r.members) for r in got} == {c: (h, members[h]) for c, h in expected.items()}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_tables(spark, folder):
    check(Tables(spark, tables_dir(folder)).contacts())


def test_common_address_chains_and_blanks(spark):
    contact = lambda k, street=None, email=None, unit=None, zip5="01234": (
        k, "Name", street, unit, "City", "ST", zip5, "US", None, email
    )
    rows = [contact(k, " 1  Main St" if k % 2 else "1 MAIN ST ", unit="" if k % 3 else None) for k in range(1, 900)]
    order = list(range(2000, 2040))
    random.Random(3).shuffle(order)
    for at, k in enumerate(order):  # a chain: each shares its address with one neighbour and its e-mail with the other
        rows.append(contact(k, f"{at // 2} Elm", f"E{(at + 1) // 2}@mail.example "))
    rows += [contact(3000, "9 Oak", "", zip5=None), contact(3001, "9 Oak", " ", zip5=None), contact(3002, None, None), contact(3003, "", None)]
    check(spark.createDataFrame(rows, CUSTOMER_CONTACTS).repartition(7))


def test_empty_table(spark):
    assert contact_households(spark.createDataFrame([], CUSTOMER_CONTACTS)).count() == 0


def test_components_of_random_links(spark):
    pick = random.Random(8)
    links = [(pick.randrange(300), pick.randrange(300)) for _ in range(180)] + [(0, k) for k in range(250, 300)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    keys = {}
    for at, (a, b) in enumerate(links):
        if a != b:
            keys.setdefault(a, []).append(at)
            keys.setdefault(b, []).append(at)
    assert got == united(keys)


def test_job(spark):
    got = jobs.contact_households(spark, tables_dir("sf0.001"))
    assert got.columns == ["customer_id", "household_id", "members"]
