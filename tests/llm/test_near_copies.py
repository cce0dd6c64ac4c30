import re
from itertools import combinations

from odd_documents import SCHEMA, odd_documents

from trailstat.llm.components import connected_components
from trailstat.llm.near_copies import near_copies


def shingles(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    if len(words) < 5:
        return {tuple(words)} if words else set()
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)}


def brute_force(rows, percent):
    """Components of all pairs whose shingle sets reach the similarity."""
    sets = [(i, shingles(text)) for i, text in rows]
    parent = {i: i for i, _ in sets}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for (i, a), (j, b) in combinations(sets, 2):
        if a and b and min(len(a), len(b)) * 100 >= percent * max(len(a), len(b)):
            common = len(a & b)
            if 100 * common >= percent * (len(a) + len(b) - common):
                first, second = sorted((root(i), root(j)))
                parent[second] = first
    return {i: (len(s), root(i)) for i, s in sets}


def test_groups_match_all_pairs(spark):
    rows = odd_documents()
    found = near_copies(spark.createDataFrame(rows, SCHEMA), percent=85).collect()
    assert len(found) == len(rows)
    wanted = brute_force([(r[0], r[1]) for r in rows if r[0] is not None], 85)
    assert {r.id: (r.n_shingles, r.component) for r in found if r.id is not None} == wanted
    assert [r.component for r in found if r.id is None] == [None]


def test_chain_of_edits_and_a_shared_passage(spark):
    """A chain links neighbours only; documents around one long passage stay apart."""
    words = [f"w{i}" for i in range(300)]
    chain = [" ".join(f"c{j}" if j < 3 * i else w for j, w in enumerate(words)) for i in range(40)]
    passage = " ".join(f"p{i}" for i in range(120))
    around = [passage + " " + " ".join(f"d{i}x{j}" for j in range(60)) for i in range(60)]
    rows = list(enumerate(chain + around))
    found = near_copies(spark.createDataFrame(rows, "doc_id long, text string"), percent=85).collect()
    assert {r.id: (r.n_shingles, r.component) for r in found} == brute_force(rows, 85)


def test_empty_table(spark):
    assert near_copies(spark.createDataFrame([], SCHEMA)).count() == 0


def test_components_of_a_long_path(spark):
    links = [(i, i + 1) for i in range(0, 200) if i != 120]
    found = {r.id: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 0 if i <= 120 else 121 for i in range(201)}
