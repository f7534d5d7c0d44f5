"""Jobs on the account network and the page graph against plain Python over the stored tables."""

import re
from collections import Counter, defaultdict

import duckdb
import pytest

from propgraph.plans import pages


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def data_dir(request, data_root):
    return f"{data_root}/{request.param}"


def rows(data_dir, sql, table):
    return duckdb.execute(f"WITH {table} AS (SELECT DISTINCT * FROM read_parquet('{data_dir}/{table}.parquet')) {sql}").fetchall()


@pytest.fixture(scope="module")
def follows(data_dir):
    sql = "SELECT src, dst, lower(trim(rel)), weight, strftime(created_at AT TIME ZONE 'UTC', '%Y-%m') FROM follows"
    return rows(data_dir, sql, "follows")


def closure(ahead, start, steps=None):
    found, front = set(start), set(start)
    while front and steps != 0:
        front = {v for u in front for v in ahead[u]} - found
        found |= front
        steps = None if steps is None else steps - 1
    return found


def test_wiki_link_regions(spark, data_dir):
    line = r"regexp_replace(line, '\r$', '')"
    titles = [m[1] for (x,) in rows(data_dir, f"SELECT {line} FROM article_lines", "article_lines") if (m := re.match(r"([0-9]+)\t", x))]
    links = [m.groups() for (x,) in rows(data_dir, f"SELECT {line} FROM link_lines", "link_lines") if (m := re.fullmatch(r"([0-9]+)\t([0-9]+)", x))]
    ahead, behind = defaultdict(set), defaultdict(set)
    for a, b in links:
        ahead[int(a)].add(int(b))
        behind[int(b)].add(int(a))
    component = {}
    everyone = {int(t) for t in titles} | set(ahead) | set(behind)
    for v in sorted(everyone):
        if v not in component:
            component |= dict.fromkeys(closure(ahead, [v]) & closure(behind, [v]), v)
    core = min(Counter(component.values()).items(), key=lambda x: (-x[1], x[0]))[0]
    kinds = {(True, True): "core", (True, False): "out", (False, True): "in", (False, False): "other"}
    out, into = closure(ahead, [core]), closure(behind, [core])
    got = {r.page_id: (r.component, r.region) for r in pages.wiki_link_regions(spark, data_dir).collect()}
    assert got == {v: (component[v], kinds[v in out, v in into]) for v in everyone}
