"""Tests for lead identity resolution against an in-memory reference implementation."""

from __future__ import annotations

import random
import re
from collections import defaultdict
from datetime import datetime

import pytest

from leadflow.operators.identity import duplicate_lead_clusters, mistyped_contact_pairs
from leadflow.plans import people
from leadflow.plans.sql import load_sql
from leadflow.scale.components import connected_components
from tests.support import assert_rows_equal, lead, make_prepared_leads, run_sql


def find_connected_components(edges) -> list[set]:
    """Return the connected components of a graph using depth-first search."""
    neighbours = defaultdict(set)
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    components = []
    while neighbours:
        stack, component = [next(iter(neighbours))], set()
        while stack:
            component.add(node := stack.pop())
            stack.extend(neighbours.pop(node, ()))
        components.append(component)
    return components


def group_leads_by_person(data_dir) -> list[list[dict]]:
    """Return each person's clean leads, ordered by first contact time."""
    leads = {
        row["lead_id"]: row
        for row in run_sql(data_dir, load_sql("clean_leads")).to_pylist()
    }
    edges = [(lead_id, lead_id) for lead_id in leads]
    for lead_id, row in leads.items():
        raw_phones = row["customer_phone"] or "", row["contact_key"]
        phones = (re.sub("[^0-9]", "", text) for text in raw_phones)
        edges += [(lead_id, phone) for phone in phones if len(phone) >= 7]
        if "@" in (row["customer_email"] or ""):
            edges.append((lead_id, row["customer_email"].strip(" ").encode().lower()))

    def sort_key(row):
        return row["first_contact_at"] or datetime.max, row["lead_id"]

    return [
        sorted((leads[n] for n in nodes if n in leads), key=sort_key)
        for nodes in find_connected_components(edges)
    ]


@pytest.fixture(params=["sample", "odd"])
def data_dir(request, data_root, odd_dir):
    if request.param == "sample":
        return str(data_root / "sf0.01")
    request.getfixturevalue("tiny_tasks")
    return odd_dir


def test_duplicate_lead_clusters_match_reference(spark, data_dir):
    expected = [
        (row["lead_id"], min(member["lead_id"] for member in cluster), len(cluster))
        for cluster in group_leads_by_person(data_dir)
        for row in cluster
    ]
    assert_rows_equal(people.duplicate_lead_clusters(spark, data_dir), expected)


def test_unique_person_funnel_matches_reference(spark, data_dir):
    by_source = defaultdict(list)
    for cluster in group_leads_by_person(data_dir):
        by_source[cluster[0]["fuente"]].append(
            (
                1,
                len(cluster),
                any(row["was_handed_off"] for row in cluster),
                any(row["odoo_won"] for row in cluster),
                sum(row["disposition"] != "duplicate" for row in cluster[1:]),
            )
        )
    expected = [
        (source, *map(sum, zip(*rows, strict=True)))
        for source, rows in by_source.items()
    ]
    assert_rows_equal(people.unique_person_funnel(spark, data_dir), expected)


def test_leads_link_across_columns_but_not_through_test_records(spark):
    rows = [
        lead(1, customer_phone="(555) 000-1"),
        lead(2, contact_key="+5550001", customer_email=" A@x.example"),
        lead(3, customer_email="a@X.example", customer_phone="5550002"),
        lead(
            4,
            customer_name="Test",
            customer_phone="5550002",
            customer_email="b@x.example",
        ),
        lead(5, customer_email="b@x.example", customer_phone="000000"),
        lead(6, customer_email="5550002", customer_phone="000000"),
    ]
    expected = [(1, 1, 3), (2, 1, 3), (3, 1, 3), (5, 5, 1), (6, 6, 1)]
    assert_rows_equal(
        duplicate_lead_clusters(make_prepared_leads(spark, rows)), expected
    )


@pytest.mark.parametrize("contracted", [False, True])
def test_connected_components_on_path_star_and_random_graphs(
    spark, request, contracted
):
    if contracted:
        request.getfixturevalue("tiny_tasks")
    rng = random.Random(3)
    path_nodes = rng.sample(range(-500, 500), 300)
    edges = list(zip(path_nodes, path_nodes[1:], strict=False))
    edges += [(2**62, n) for n in range(1000, 1200)]
    edges += [tuple(rng.sample(range(2000, 2300), 2)) for _ in range(120)]
    actual = connected_components(
        spark.createDataFrame(edges + edges[:50], "a long, b long")
    )
    assert_rows_equal(
        actual,
        [
            (node, min(nodes))
            for nodes in find_connected_components(edges)
            for node in nodes
        ],
    )


@pytest.mark.usefixtures("tiny_tasks")
def test_detects_typos_at_every_position_for_every_duplicate(spark):
    key = "+99955500012"
    typos = [key[:pos] + "x" + key[pos + 1 :] for pos in range(len(key))]
    keys = [key] * 40 + typos + [key[:-1], key + "0"]
    rows = [
        lead(n, customer_name="Ana", contact_key=text) for n, text in enumerate(keys)
    ]
    expected = [
        (lead_id, 40 + pos, pos + 1) for lead_id in range(40) for pos in range(len(key))
    ]
    assert_rows_equal(
        mistyped_contact_pairs(make_prepared_leads(spark, rows)), expected
    )
