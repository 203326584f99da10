"""Record histories, carried changes, lasting identities and survivor groups against plain Python."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from recordmatch.functions.text import match_text
from recordmatch.operators.similarity import group_pairs, text_groups
from recordmatch.operators.survivors import first_survivors, survivor_groups
from recordmatch.plans import changes, matching

FIELDS = ("client_name", "address", "email", "phone_number")


@pytest.fixture(scope="module")
def folder(data_dir):
    return f"{data_dir}/sf0.001"


@pytest.fixture(scope="module")
def contacts(spark, folder):
    return {r.client_id: r for r in spark.read.parquet(f"{folder}/contacts.parquet").distinct().collect()}


@pytest.fixture(scope="module")
def events(spark, folder):
    found = defaultdict(list)
    for r in spark.read.parquet(f"{folder}/contact_changes.parquet").distinct().collect():
        found[r.client_id].append(r)
    return {client: sorted(own, key=lambda r: (r.changed_at, r.change_id)) for client, own in found.items()}


def fields(row) -> tuple:
    return tuple(row[f] for f in FIELDS)


def test_contact_history(spark, folder, contacts, events):
    want = set()
    for client in contacts.keys() | events.keys():
        states = [(r.created_at, None, "I", fields(r)) for r in [contacts.get(client)] if r]
        states += [(r.changed_at, r.change_id, r.op, fields(r)) for r in events.get(client, [])]
        for (start, change, op, values), following in zip(states, [*states[1:], (None,)], strict=True):
            if op != "D" and (following[0] is None or following[0] > start):
                want.add((client, start, following[0], *values, change))
    rows = changes.contact_history(spark, folder).collect()
    assert len(rows) == len(want) and {tuple(r) for r in rows} == want
    current = {tuple(r)[:5] for r in changes.merged_contacts(spark, folder).collect()}
    assert {(r.client_id, *fields(r)) for r in rows if r.valid_to is None} == current


def test_changes_are_carried_over(spark, folder, contacts, events):
    current = {r.client_id: fields(r) for r in changes.merged_contacts(spark, folder).collect()}
    members = defaultdict(list)
    for r in matching.contact_clusters(spark, folder).collect():
        if r.client_id in current:
            members[r.min_id].append(r.client_id)
    want = {}
    for own in members.values():
        after = {client: list(current[client]) for client in own}
        for at in range(4):
            changed = [c for c in own if current[c][at] != contacts[c][FIELDS[at]]]
            if changed:
                last = max(changed, key=lambda c: (events[c][-1].changed_at, events[c][-1].change_id))
                for client in own:
                    after[client][at] = current[last][at]
        want |= {client: tuple(values) for client, values in after.items() if tuple(values) != current[client]}
    got = {r.client_id: fields(r) for r in changes.propagated_contact_changes(spark, folder).collect()}
    assert want and got == want


def test_survivor_groups(spark):
    """Made-up numbered names, which form long chains of matches."""
    draw = random.Random(2)
    texts = {i: f"customer{draw.randint(0, 160):05d}ofthemadeuptable" for i in range(300)} | {900: "x", 901: "x", 902: ""}
    sets = {i: {t[n : n + 2] for n in range(len(t) - 1)} for i, t in texts.items()}
    distance = lambda a, b: 1 - len(sets[a] & sets[b]) / len(sets[a] | sets[b]) if sets[a] and sets[b] else 1.0
    near = {i: [j for j in texts if j != i and distance(i, j) < 0.1] for i in texts}
    survivors, want = [], {}
    for i in sorted(texts):
        joins = [(distance(i, s), s) for s in survivors if s in near[i]]
        if not joins:
            survivors.append(i)
        if near[i]:
            want[i] = min(joins, default=(0.0, i))
    records = spark.createDataFrame(list(texts.items()), "id long, name string")
    groups = text_groups(records, "id", match_text(["name"]))
    got = {r.id: (r.distance, r.survivor) for r in survivor_groups(groups, group_pairs(groups, 0.1)).collect()}
    assert got == want and len(set(s for _, s in want.values())) > 5


def test_a_chain_keeps_every_other_record(spark):
    chain = spark.range(1, 30).selectExpr("id AS low", "id + 1 AS high")
    assert sorted(r.id for r in first_survivors(chain).collect()) == list(range(1, 31, 2))
