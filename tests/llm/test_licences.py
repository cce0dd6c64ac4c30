import random

from odd_documents import SCHEMA, odd_documents, sentence

from trailstat.llm.licence_texts import TEMPLATES
from trailstat.llm.licences import find_licences


def test_planted_texts_are_found(spark):
    rng = random.Random(4)
    rows, wanted = [], set()
    for i, (name, text) in enumerate(TEMPLATES.items()):
        rows.append((2 * i, f"{sentence(rng, 50)}\n{text} {sentence(rng, 20)}"))
        wanted.add((2 * i, name))
        words = text.split()
        if len(words) > 20:  # a changed, a missing and an added word
            words[7], words[12:13] = "changed", []
            words.insert(17, "added")
            rows.append((2 * i + 1, sentence(rng, 9) + " " + " ".join(words).upper()))
            wanted.add((2 * i + 1, name))
    found = find_licences(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.id, r.licence) for r in found} == wanted
    for r in found:
        assert 0.8 <= r.coverage <= 1
        assert r.matched_text in dict(rows)[r.id]


def test_other_texts_match_nothing(spark):
    assert find_licences(spark.createDataFrame(odd_documents(), SCHEMA)).count() == 0
    assert find_licences(spark.createDataFrame([], SCHEMA)).count() == 0


def test_repeats_are_reported_each(spark):
    text = "All rights reserved. " * 3
    found = find_licences(spark.createDataFrame([(1, text), (1, text)], "doc_id long, text string")).collect()
    assert [(r.first_word, r.end_word) for r in found] == [(0, 3), (3, 6), (6, 9)] * 2


def test_changed_short_notices_and_added_passages_are_found(spark):
    words = TEMPLATES["MIT"].split()
    middle = len(words) // 2
    texts = {
        "MIT notice": "Released under our MIT License.",
        "CC-BY-4.0 notice": "Licensed under CC BY 4.1",
        "MIT": " ".join([*words[:middle], *sentence(random.Random(3), 15).split(), *words[middle:]]),
    }
    rows = [(i, f"before {text} after") for i, text in enumerate(texts.values())]
    found = find_licences(spark.createDataFrame(rows, "doc_id long, text string")).orderBy("id").collect()
    assert [r.licence for r in found] == list(texts)
    assert found[2].coverage == 1 and found[2].end_word - found[2].first_word > len(words)


def test_whole_licences_are_matched_to_their_end(spark):
    ends = {
        "MIT": "DEALINGS IN THE SOFTWARE", "ISC": "PERFORMANCE OF THIS SOFTWARE", "BSD-2-Clause": "POSSIBILITY OF SUCH DAMAGE",
        "BSD-3-Clause": "POSSIBILITY OF SUCH DAMAGE", "Apache-2.0": "limitations under the License",
        "GPL-3.0": "licenses/why-not-lgpl.html",
    }
    rows = [(i, f"Copyright (c) 2020 A. Writer\n\n{TEMPLATES[name]}\nmain") for i, name in enumerate(ends)]
    found = find_licences(spark.createDataFrame(rows, "doc_id long, text string")).orderBy("id").collect()
    assert [(r.licence, r.coverage) for r in found] == [(name, 1.0) for name in ends]
    assert all(r.matched_text.endswith(end) for r, end in zip(found, ends.values()))
