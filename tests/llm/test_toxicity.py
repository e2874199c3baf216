"""Toxicity scoring tests. The insults and threats are synthetic test data and are not directed at anyone."""

from pathlib import Path

from ratewell.llm import queries, toxicity
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    assert_rows_preserved,
    documents,
    create_df,
    generate_words,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_rows

LABELS_SCHEMA = "doc_id long, toxic int"
CLAUSE_SCORES = {
    "What an idiot.": [1.0],
    "You are an IDIOT": [2.0],
    "An idiot is what you are": [2.0],
    "No, you idiot": [2.0],
    "You are not an idiot": [0.2],
    "That isn’t an idiot": [0.1],
    "Not today. Idiot!": [1.0],
    "Sam said that you are an idiot": [0.4],
    "I think Sam said that you are an idiot": [0.4],
    "I said that you are an idiot": [2.0],
    "We already told you that we will hurt you": [3.0],
    "I said that Sam called you an idiot": [0.4],
    "The note read “Go away. Idiot” and more; moron": [0.2, 1.0],
    '"Fine" idiot': [1.0],
    "I will kill you": [3.0],
    "Ich werde dich töten": [3.0],
    "Je vais te tuer": [3.0],
    "I will never hurt you": [0.3],
    "Smoking can kill you": [1.0],
    "I will kill the process for you": [],
    "You are kind": [],
}


def test_clause_scores_are_weighted_by_context(spark):
    scored_rows = toxicity.score_toxicity(documents(spark, CLAUSE_SCORES)).collect()
    assert {
        row.text: [round(clause.score, 6) for clause in row.clauses]
        for row in scored_rows
    } == CLAUSE_SCORES
    scores = {row.text: row.score for row in scored_rows}
    assert (
        scores["I will kill you"]
        > scores["What an idiot."]
        > 0.5
        > 0.3
        > scores["Sam said that you are an idiot"]
    )


def test_learns_insults_and_stems_without_overfitting_to_duplicates(spark):
    vocabulary = generate_words(40, "plain")
    clean_texts = [" ".join(vocabulary[n % 30 : n % 30 + 10]) for n in range(300)]
    toxic_texts = [
        f"{text} zorbl{'aeiou'[n % 5]}" for n, text in enumerate(clean_texts[:40])
    ] + ["one copied rant zorbla"] * 40
    labels = create_df(
        spark,
        LABELS_SCHEMA,
        [(n, int(n >= 300)) for n in range(380)]
        + [(None, 1), (1, None), (2, 7), (300, 0)],
    )
    model = toxicity.learn_toxicity(
        with_conflicting_columns(documents(spark, clean_texts + toxic_texts)),
        with_conflicting_columns(labels),
    )
    unseen_docs = documents(
        spark,
        [
            f"{clean_texts[3]} Zorblify",
            f"{clean_texts[3]} one copied rant",
            "not zorbla",
            clean_texts[4],
        ],
    )
    scores = [
        score
        for _, score in sorted(
            collect_rows(toxicity.score_toxicity(unseen_docs, model)["doc_id", "score"])
        )
    ]
    assert scores[0] > 0.9 and max(scores[1:]) < 0.1


def test_held_out_precision_and_recall(spark, sample_dir):
    large_sample_dir = str(Path(sample_dir).with_name("sf0.1"))
    predictions = queries.toxicity_scores(spark, large_sample_dir).join(
        queries.read_corpus_table(spark, large_sample_dir, "labels"), "doc_id"
    )
    pairs = collect_rows(predictions.filter("held_out")["toxic", "predicted"])
    true_pos, false_neg, false_pos = map(pairs.count, [(1, 1), (1, 0), (0, 1)])
    # A few percent of the sample documents labeled toxic contain no insult.
    assert (
        true_pos / (true_pos + false_neg) > 0.9
        and true_pos / (true_pos + false_pos) > 0.9
    )


def test_handles_edge_case_rows(spark):
    long_text = f"{generate_text(200_000, 1, letters='abcdé')}. 😀 You idiot, go! Bye"
    docs = with_conflicting_columns(
        create_df(
            spark,
            DOCUMENTS_SCHEMA,
            [(1, None), (2, ""), (2, ""), (None, "fine"), (3, '"'), (4, long_text)],
        )
    )
    result = toxicity.score_toxicity(docs)
    assert_rows_preserved(result, docs, "score", "clauses")
    *clean_rows, toxic_row = result.orderBy("doc_id").collect()
    assert {(round(row.score, 3), len(row.clauses)) for row in clean_rows} == {
        (0.018, 0)
    }
    assert [
        long_text[clause.start_char : clause.end_char] for clause in toxic_row.clauses
    ] == ["You idiot, go"] and toxic_row.score > 0.5


def test_handles_empty_tables(spark):
    assert collect_rows(toxicity.score_toxicity(documents(spark, []))) == []
    assert (
        toxicity.learn_toxicity(
            documents(spark, ["text"]), create_df(spark, LABELS_SCHEMA, [])
        )
        == toxicity.ToxicityModel()
    )
    assert (
        toxicity.learn_toxicity(
            documents(spark, [None]), create_df(spark, LABELS_SCHEMA, [(0, 1)])
        ).insults
        == {}
    )
