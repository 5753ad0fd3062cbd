"""Test that recurring template lines are removed and all other content is preserved."""

from collections import Counter

from adweave.llm import queries
from adweave.llm.line_templates import drop_template_lines, find_recurring_templates
from adweave.storage.scratch import materialize
from tests.llm.corpus import make_docs, generate_text, read_texts
from tests.support import collect_sorted_rows

NAMES = "ann bob cy dee ed flo gus".split()


def test_replaces_variable_fields_with_wildcards(spark):
    lines = [
        f"Posted by {name} in the forum at 1{n}:00" for n, name in enumerate(NAMES)
    ]
    texts = [f"{line}\n{generate_text(n, 8)}" for n, line in enumerate(lines)]
    templates = find_recurring_templates(make_docs(spark, texts))
    assert collect_sorted_rows(templates) == [
        ("Posted by <*> in the forum at <*>", len(NAMES))
    ]


def test_drops_only_templates_found_in_enough_distinct_texts(spark, as_if_large):
    notice = generate_text(99, 60).split()
    cases = []
    for n, name in enumerate(NAMES[:5]):
        body = f"{generate_text(n, 9)}\n\n  {generate_text(10 + n, 3)}\r"
        edited_notice = " ".join([*notice[: 10 + 8 * n], name, *notice[11 + 8 * n :]])
        cases += [
            (f"Page {n}\tof  {n + 5}\n{body}\n{edited_notice}", body),
            # Two templates and some non-template lines share one leaf.
            (f"Sign in to follow {name}\nSign in or lose {name}\n{name}", name),
            (f"Sign in {generate_text(20 + n, 3)}",) * 2,
            (f"{n} {n + 1} {n + 2}",) * 2,
            ("copies of one text\ncount once",) * 2,
        ]
    cases += [(f"one text too few\n{generate_text(30 + n, 5)}",) * 2 for n in range(4)]
    cases += [("again and again\n" * 9,) * 2]
    cases += [
        (f"All rights reserved\n{generate_text(n, 2)}", generate_text(n, 2))
        for n in range(100, 300)
    ]
    cleaned = drop_template_lines(
        make_docs(spark, [text for text, _ in cases])
    ).orderBy("doc_id")
    rows = cleaned.collect()
    assert [row.text for row in rows] == [expected for _, expected in cases]
    assert [row.dropped_lines for row in rows[:3]] == [[0, 4], [0, 1], []]


def test_long_lines_are_compared_token_by_token(spark, as_if_large):
    def make_notice(n_words: int, variable_positions: range, value: str) -> str:
        words = generate_text(n_words, n_words).split()
        return " ".join(
            value if pos in variable_positions else word
            for pos, word in enumerate(words)
        )

    # The last template is exactly 70% constant; the retained lines are one word below that.
    template_specs = [
        (160, range(5, 160, 20)),
        (17, range(2, 17, 3)),
        (100, range(10, 100, 3)),
    ]
    retained_lines = [
        make_notice(100, range(7, 100, 3), name).upper() for name in NAMES
    ]
    texts = [
        "\n".join([*(make_notice(*spec, name) for spec in template_specs), line])
        for name, line in zip(NAMES, retained_lines)
    ]
    docs = make_docs(spark, texts * 2)
    assert [
        row.text for row in sorted(drop_template_lines(docs).collect())
    ] == retained_lines * 2
    expected = [(make_notice(*spec, "<*>"), len(NAMES)) for spec in template_specs]
    assert sorted(find_recurring_templates(docs).collect()) == sorted(expected)


def test_drops_long_passages_found_in_at_least_two_texts(spark, as_if_large):
    passage = f"{generate_text(1, 50)} 1999"
    common = generate_text(2, 60)
    short = generate_text(3, 50)
    dropped = [passage, passage.replace(" ", " \t"), *[common] * 5]
    twice_in_one_text = f"{generate_text(4, 60)}\n{generate_text(4, 60)}"
    numeric_lines = [
        f"readings {' '.join(map(str, range(n, n + 60)))}" for n in range(2)
    ]
    retained = [*[short] * 4, twice_in_one_text, *numeric_lines]
    texts = [
        f"{generate_text(10 + n, 5)}\n{line}"
        for n, line in enumerate(dropped + retained)
    ]
    docs = make_docs(spark, texts * 2)
    dropped_indices = [
        row.dropped_lines for row in sorted(drop_template_lines(docs).collect())
    ]
    assert dropped_indices == ([[1]] * len(dropped) + [[]] * len(retained)) * 2
    assert sorted(find_recurring_templates(docs).collect()) == sorted(
        [(passage, 2), (common, 5)]
    )


def test_handles_edge_cases_and_empty_input(odd_docs, no_docs):
    assert collect_sorted_rows(
        drop_template_lines(odd_docs).drop("dropped_lines")
    ) == collect_sorted_rows(odd_docs)
    assert drop_template_lines(no_docs).isEmpty()


def test_removes_sample_corpus_boilerplate_with_few_false_positives(spark, sample):
    texts = read_texts(sample)
    doc_frequency = Counter(
        line for text in set(texts.values()) for line in set(text.split("\n"))
    )
    rows = queries.remove_boilerplate(spark, sample).collect()
    assert sorted(row.doc_id for row in rows) == sorted(texts)
    retained_lines = {line for row in rows for line in row.text.split("\n")}
    assert not [
        line for line in retained_lines if doc_frequency[line] >= 5 and line.strip()
    ]
    unique_lines = {line for line, n_texts in doc_frequency.items() if n_texts == 1}
    assert len(unique_lines - retained_lines) < 0.005 * len(unique_lines)


def test_preserves_metadata_map_column(spark, as_if_large):
    docs = make_docs(
        spark, [f"{generate_text(n, 9)}\nShare this page" for n in range(6)]
    )
    cleaned = drop_template_lines(docs.selectExpr("*", "map('n', doc_id) AS meta"))
    assert sorted(cleaned.collect()) == [
        (n, generate_text(n, 9), {"n": n}, [1]) for n in range(6)
    ]


def test_overwrites_existing_dropped_lines_column(spark, as_if_large):
    docs = make_docs(
        spark, [f"{generate_text(n, 9)}\nShare this page" for n in range(6)]
    )
    cleaned = drop_template_lines(
        materialize(docs.selectExpr("*", "2 AS Dropped_Lines"))
    )
    assert sorted(cleaned.collect()) == [
        (n, generate_text(n, 9), [1]) for n in range(6)
    ]
