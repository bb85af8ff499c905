from __future__ import annotations

from collections import Counter
from itertools import combinations

import pytest

from quartermill.llm.documents import read_corpus_table
from quartermill.llm.paragraph_dedup import MatchConfig, remove_repeated_passages
from quartermill.llm.queries import repeated_paragraphs
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    ascii_lower,
    components,
    documents,
    edited,
    generate_text,
    split_words,
)
from tests.support import bag


def extract_shingles(paragraph):
    words = split_words(ascii_lower(paragraph))
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)}


def reference_dedup(rows):
    """Compare all paragraph pairs by Jaccard similarity and keep the first of each connected component."""
    lines = [
        (doc_id, line)
        for doc_id, text in sorted(rows)
        for line in text.splitlines(keepends=True)
    ]
    shingle_sets = [extract_shingles(line) for _, line in lines]
    pairs = combinations([i for i, shingles in enumerate(shingle_sets) if shingles], 2)
    edges = [
        (a, b)
        for a, b in pairs
        if 5 * len(shingle_sets[a] & shingle_sets[b])
        >= 4 * len(shingle_sets[a] | shingle_sets[b])
    ]
    clusters = components(len(lines), edges)
    retained_lines = [line for i, line in enumerate(lines) if i == min(clusters[i])]
    return Counter(
        (
            doc_id,
            "".join(
                line for line_doc_id, line in retained_lines if line_doc_id == doc_id
            ),
        )
        for doc_id, _ in rows
    )


def test_lsh_banding_is_tuned_to_target_recall():
    assert MatchConfig().banding() == (10, 3)
    assert MatchConfig(max_hashes=128).banding() == (18, 5)
    with pytest.raises(ValueError):
        MatchConfig(max_hashes=2).banding()


@pytest.mark.parametrize("block_rows", [400, 3])
def test_dedup_matches_all_pairs_reference(spark, as_if_large, block_rows):
    def make_variant(n):
        return edited(
            generate_text(n % 3, 80), *range(n, 80, 80 // (1 + n % 4)), word=f"w{n}"
        )

    rows = [
        (n, f"a short common line\n{make_variant(n)}\n{generate_text(100 + n, 30)}")
        for n in range(60)
    ]
    threshold_text = " ".join(f"t{n}" for n in range(24))
    rows += [
        (70, threshold_text),
        (71, threshold_text.rsplit(" ", 4)[0].upper()),
        (72, f"{generate_text(7, 25)}\n" * 3),
    ]
    config = MatchConfig(passage_words=1_000, block_rows=block_rows)
    expected = reference_dedup(rows)
    assert (71, "") in expected
    assert (
        bag(remove_repeated_passages(documents(spark, rows), config), "doc_id", "text")
        == expected
    )


def test_detects_duplicate_passages_inside_longer_paragraphs(spark):
    def embed_passage(n):
        return f"{generate_text(100 + n, 20 + 7 * n)} {generate_text(n % 20, 50)} {generate_text(200 + n, 300)}"

    rows = [(n, embed_passage(n)) for n in range(40)] + [(40, generate_text(40, 2_000))]
    result = {
        row.doc_id: row
        for row in remove_repeated_passages(documents(spark, rows)).collect()
    }
    assert all(
        result[n].text == embed_passage(n) and result[n].cluster_ids for n in range(20)
    )
    assert all(
        result[n].n_removed and generate_text(200 + n, 300)[30:] in result[n].text
        for n in range(20, 40)
    )
    assert (result[40].text, result[40].cluster_ids) == (rows[40][1], [])


def make_numbered_words(prefix, count):
    return [f"{prefix}é{n}" for n in range(count)]


@pytest.mark.parametrize("block_rows", [400, 2])
def test_removes_embedded_duplicate_passage_in_full(spark, block_rows):
    rows, expected = [], []

    def add_case(passage, words_before, words_after, retained):
        unique_words = make_numbered_words(
            f"own{len(rows)}", words_before + words_after
        )
        prefix = "".join(f"{word} " for word in unique_words[:words_before])
        suffix = "".join(f" {word}" for word in unique_words[words_before:])
        expected.append(
            (
                len(rows),
                prefix + retained + suffix,
                len(passage.encode()) - len(retained.encode()),
            )
        )
        rows.append((len(rows), prefix + passage + suffix))

    for length in (50, 51, 61, 74, 75, 200):
        words = make_numbered_words(f"p{length}", length)
        add_case(" ".join(words), 90, 90, retained=" ".join(words))
        for words_before, words_after in ((0, 150), (3, 150), (80, 80), (150, 0)):
            add_case(
                "  ".join(words).replace("p", "P"),
                words_before,
                words_after,
                retained="",
            )
        # The last copy overlaps more with the preceding copy than with the first occurrence.
        extended_passage = " ".join(["left", *words, "right"])
        add_case(extended_passage, 90, 90, retained="left  right")
        add_case(extended_passage, 90, 90, retained="")
    result = remove_repeated_passages(
        documents(spark, rows), MatchConfig(block_rows=block_rows)
    )
    assert bag(result, "doc_id", "text", "n_removed") == Counter(expected)


def test_detects_duplicate_passage_of_short_lines(spark):
    short_lines = "\n".join(generate_text(n, 5) for n in range(10))
    rows = [
        (n, f"{generate_text(20 + n, 60)}\n{short_lines}\n{generate_text(30 + n, 60)}")
        for n in range(2)
    ]
    result = remove_repeated_passages(documents(spark, rows))
    assert bag(result.selectExpr("doc_id", "n_removed > 0")) == Counter(
        [(0, False), (1, True)]
    )


def wrap_words(words, width, separator="\n"):
    return separator.join(
        " ".join(words[i : i + width]) for i in range(0, len(words), width)
    )


@pytest.mark.parametrize("cut_lone_lines", [True, False])
def test_removes_exact_and_near_duplicates_made_of_short_lines(spark, cut_lone_lines):
    cases = []
    for width, count in ((3, 3), (1, 12), (4, 29), (8, 32)):
        text = wrap_words(make_numbered_words(f"exact{width}", count), width)
        cases += [(text, text), (text, "")]
    for width, separator in ((2, "\n\n"), (3, "\n"), (9, "\n"), (45, "\n")):
        words = make_numbered_words(f"near{width}", 45)
        text = wrap_words(words, width, separator)
        cases += [
            (text, text),
            (wrap_words([*words[:-2], "changed", words[-1]], 7), ""),
        ]

    line = " ".join(make_numbered_words("line", 5))
    verse_words = make_numbered_words("verse", 30)
    first_body = wrap_words(make_numbered_words("first", 30), 4)
    second_body = wrap_words(make_numbered_words("second", 30), 4)
    text = f"{line}\n{first_body}\n\n{wrap_words(verse_words, 3)}"
    expected_line = "" if cut_lone_lines else f"{line}\n"
    cases += [
        (text, text),
        (
            f"{line}\n{second_body}\n\n{wrap_words(verse_words[1:], 4)}",
            f"{expected_line}{second_body}\n\n",
        ),
    ]
    double_spaced = wrap_words(make_numbered_words("spaced", 24), 6, "\n\n")
    cases += [(double_spaced, double_spaced), (f"{double_spaced}\n\nnew", "new")]
    docs = documents(spark, [(n, text) for n, (text, _) in enumerate(cases)])
    result = remove_repeated_passages(docs, MatchConfig(cut_lone_lines=cut_lone_lines))
    assert bag(result, "doc_id", "text") == Counter(
        (n, expected_text) for n, (_, expected_text) in enumerate(cases)
    )


def test_removes_only_shared_menu_and_reports_isolated_duplicate_line(spark):
    menu = wrap_words(make_numbered_words("menu", 900), 15)
    greeting = "the same six words greet everyone"
    unique_bodies = [
        wrap_words(make_numbered_words(f"own{n}", 90), 10) for n in range(2)
    ]
    rows = [(n, f"{menu}\n\n{unique_bodies[n]}") for n in range(2)] + [
        (n, f"{greeting}\n{generate_text(n, 60)}") for n in (2, 3)
    ]
    result = sorted(remove_repeated_passages(documents(spark, rows)).collect())
    assert [row.text for row in result] == [
        rows[0][1],
        unique_bodies[1],
        rows[2][1],
        rows[3][1],
    ]
    assert [(row.n_repeated > 0, row.n_repeated_lines) for row in result] == [
        (0, 0),
        (1, 60),
        (0, 0),
        (0, 1),
    ]
    assert result[3].repeated_bytes == {
        "line": len(greeting) + 1,
        "paragraph": 0,
        "text": 0,
        "passage": 0,
    }
    assert result[1].repeated_bytes["paragraph"] == len(menu.encode()) + 1


def test_removes_duplicates_and_preserves_unique_text_in_sample_documents(
    spark, medium_dir
):
    """Bound the expected removals by checking every word window and long line against all earlier ones."""
    rows = sorted(
        read_corpus_table(spark, medium_dir).select("doc_id", "text").collect()
    )
    result = {
        row.doc_id: row for row in repeated_paragraphs(spark, medium_dir).collect()
    }
    seen_hashes = set()
    shingle_index = {}
    for doc_id, text in rows:
        words, must_remove, may_remove, offset = (
            split_words(ascii_lower(text)),
            set(),
            set(),
            0,
        )
        for width, covered in (
            (50, must_remove),
            (5, may_remove),
            (len(words), may_remove),
        ):
            for start in range(len(words) - width + 1):
                if (
                    window_hash := hash(tuple(words[start : start + width]))
                ) in seen_hashes and width:
                    covered.update(range(start, start + width))
                seen_hashes.add(window_hash)
        for line in text.split("\n"):
            shingles, line_positions = extract_shingles(line), range(
                offset, offset := offset + len(split_words(line))
            )
            candidates = {
                id(other): other
                for shingle in shingles
                for other in shingle_index.get(shingle, [])
            }.values()
            if any(
                5 * len(shingles & other) >= 4 * len(shingles | other)
                for other in candidates
            ):
                (must_remove if len(line_positions) >= 20 else may_remove).update(
                    line_positions
                )
            for shingle in shingles:
                shingle_index.setdefault(shingle, []).append(shingles)
        retained_words = Counter(split_words(ascii_lower(result[doc_id].text)))
        assert retained_words <= Counter(
            word for position, word in enumerate(words) if position not in must_remove
        )
        assert (
            len(words) - retained_words.total()
            <= len(must_remove | may_remove) / MatchConfig.similarity
        )
        assert result[doc_id].n_removed or not result[doc_id].n_repeated
    assert 0.05 < sum(row.n_removed > 0 for row in result.values()) / len(rows) < 0.25


def test_run_of_short_lines_does_not_match_its_own_line(spark):
    rows = [
        (0, wrap_words(make_numbered_words("a", 20), 19)),
        (1, "title\n" + " ".join(make_numbered_words("b", 19))),
    ]
    result = remove_repeated_passages(documents(spark, rows)).selectExpr(
        "doc_id", "text", "size(cluster_ids)"
    )
    assert bag(result) == Counter((*row, 0) for row in rows)


def test_preserves_unique_paragraphs_of_any_length(spark):
    rows = [
        (
            num_words,
            "\n".join(generate_text(100 * num_words + n, num_words) for n in range(60)),
        )
        for num_words in range(1, 60)
    ]
    result = remove_repeated_passages(documents(spark, rows)).selectExpr(
        "doc_id", "text", "size(cluster_ids)"
    )
    assert bag(result) == Counter((*row, 0) for row in rows)


def test_handles_edge_case_rows(spark):
    large_text = generate_text(20, 400_000)
    passage = " ".join(make_numbered_words("twice", 60))
    rows = [*EDGE_CASE_ROWS, (20, f"{passage} {large_text} {passage}")]
    deduped_texts = {7: "echo  ", 20: f"{passage} {large_text} ", 2**63 - 1: ""}
    result = remove_repeated_passages(documents(spark, rows))
    expected = [
        (doc_id, deduped_texts.get(doc_id, text), "extra", "extra")
        for doc_id, text in rows
    ]
    assert bag(result, "doc_id", "text", "node", "_result") == Counter(expected)
