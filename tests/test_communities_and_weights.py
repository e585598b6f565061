"""Page communities and carried-over weights, compared with plain walks and exact solutions."""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
import pytest

import model as M
from entitygraph.operators import communities as CM
from entitygraph.operators import rank_update as RU
from entitygraph.plans import catalog
from entitygraph.session import new_scratch_dir
from table_files import data_dir, read_rows

EDGES = "src long, dst long, links long"


def walk_communities(edges):
    between, labels = defaultdict(Counter), {v: v for edge in edges for v in edge if v}
    for u, v in edges:
        if u and v and u != v:
            between[u][v] += 1
            between[v][u] += 1
    for number in range(1, 11):
        before = dict(labels)
        for v in between:
            if v % 2 == number % 2:
                totals = Counter()
                for u, n in between[v].items():
                    totals[before[u]] += n / sum(between[u].values())
                best = [label for label, total in totals.items() if total >= max(totals.values()) * (1 - 1e-9)]
                labels[v] = before[v] if before[v] in best else min(best)
    return labels


def exact_weights(edges):
    ids = sorted({v for edge in edges for v in edge})
    place, out = {v: i for i, v in enumerate(ids)}, Counter(u for u, _ in edges)
    passed = np.zeros((len(ids), len(ids)))
    for u, v in edges:
        passed[place[v], place[u]] += 0.85 / out[u]
    raw = np.linalg.solve(np.eye(len(ids)) - passed, np.full(len(ids), 0.15))
    return dict(zip(ids, raw * len(ids) / raw.sum()))


def counted(spark, edges):
    return spark.createDataFrame([(*edge, n) for edge, n in Counter(edges).items()], EDGES)


def weights_after(spark, edges, earlier=None):
    folder = new_scratch_dir(spark, "weights")
    RU.write_weights(counted(spark, edges), folder, earlier, accuracy=0.01)
    return folder, dict(map(tuple, RU.read_weights(spark, folder).collect()))


def test_two_rings_joined_by_one_link(spark):
    ring = lambda first: [(first + i, first + j) for i in range(4) for j in range(4) if i != j]
    edges = ring(1) + ring(11) * 2 + [(4, 11), (20, 0), (21, 21), (-3, -4)]
    found = dict(map(tuple, CM.page_communities(counted(spark, edges), new_scratch_dir(spark, "communities")).collect()))
    assert found == walk_communities(edges)
    assert len({found[v] for v in (1, 2, 3, 4)}) == len({found[v] for v in (11, 12, 13, 14)}) == 1
    assert found[1] != found[11] and (found[20], found[21]) == (20, 21) and 0 not in found
    nothing = CM.page_communities(counted(spark, []), new_scratch_dir(spark, "communities"))
    assert nothing.count() == 0


def test_communities_of_the_dump(spark):
    tables = data_dir("odd")
    edges = [(src, dst) for *_, src, dst in M.edges(M.pages(read_rows(spark, tables, "page_lines")))]
    assert dict(map(tuple, catalog.page_communities(spark, tables).collect())) == walk_communities(edges)


def test_weights_follow_added_moved_and_removed_links(spark):
    draw = np.random.default_rng(4)
    edges = [(int(u), int(v)) for u, v in zip(draw.integers(0, 60, 200), draw.integers(0, 30, 200) ** 2 // 30)]
    steps = [edges, edges[20:90] + [(70, 1), (1, 71), (71, 70), (5, 5)]]
    earlier = None
    for links in steps:
        earlier, found = weights_after(spark, links, earlier)
        assert found == pytest.approx(exact_weights(links), rel=0.02)


def test_weights_of_a_grown_dump(spark):
    tables = data_dir("odd")
    lines = read_rows(spark, tables, "page_lines")
    newest = max(row["dump_file"] for row in lines)
    sides = [[row for row in lines if row["dump_file"] < newest], lines]
    old, new = (exact_weights([(src, dst) for *_, src, dst in M.edges(M.pages(side))]) for side in sides)
    found = catalog.update_page_weights_job(spark, tables).collect()
    assert {row["wid"] for row in found} == set(old) | set(new) and len(found) == len(set(old) | set(new))
    assert {row["wid"]: row["old_weight"] for row in found if row["old_weight"] is not None} == pytest.approx(old, rel=1e-3)
    assert {row["wid"]: row["new_weight"] for row in found if row["new_weight"] is not None} == pytest.approx(new, rel=1e-3)


def test_first_file_has_no_earlier_weights(spark):
    _, found = weights_after(spark, [(1, 2), (2, 1)], weights_after(spark, [])[0])
    assert found == pytest.approx({1: 1.0, 2: 1.0}, rel=0.02)
