import numpy as np
from tokenizers import Tokenizer

from corpus_pipeline import STAGES, run
from millrace.llm.common.frames import store
from millrace.llm.queries import WORD_VOCABULARY
from millrace.llm.tokens.segments import resolve_tokenizer_path
from tests.comparing import create_dataframe
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    collect_by_key,
    generate_text,
    with_conflicting_columns,
)

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
PASSAGE = generate_text(1, 60)
# The password below is a dummy value.
TEXTS = [
    f"{generate_text(2, 200)} ({PASSAGE})",
    None,
    "12 34",
    generate_text(3, 300),
    generate_text(3, 300) + " more",
    generate_text(3, 300),
    f"{generate_text(4, 200)} [{PASSAGE}]",
    f"{generate_text(5, 50)} password=madeupvalue ok",
    PASSAGE,
]


def create_corpus_df(spark, texts):
    rows = [
        (doc_id, text, "aa" if doc_id % 2 else None, None, None)
        for doc_id, text in enumerate(texts)
    ]
    return with_conflicting_columns(create_dataframe(spark, rows, DOCUMENT_SCHEMA))


def test_each_stage_produces_expected_output(spark):
    docs_df = create_corpus_df(spark, TEXTS)
    input_dtypes = docs_df.dtypes
    doc_ids_by_stage = []
    for _, stage in STAGES[:-1]:
        docs_df = store(stage(spark, docs_df, ""))
        assert docs_df.dtypes == input_dtypes
        doc_ids_by_stage.append(sorted(collect_by_key(docs_df, "text")))
    assert doc_ids_by_stage == [
        [0, 3, 4, 5, 6, 7, 8],
        [0, 3, 6, 7, 8],
        [0, 3, 6, 7],
        [0, 3, 6, 7],
    ]

    texts = {0: TEXTS[0], 3: TEXTS[3], 6: TEXTS[6].replace(PASSAGE, "")}
    texts[7] = TEXTS[7].replace("madeupvalue", "[REDACTED]")
    assert collect_by_key(docs_df, "text", "n_chars") == {
        doc_id: (t, len(t)) for doc_id, t in texts.items()
    }
    assert_extra_columns_preserved(docs_df)

    encode = Tokenizer.from_file(resolve_tokenizer_path(WORD_VOCABULARY)).encode
    expected = {
        doc_id: np.array([*encode(t).ids, 2], "<u4").tobytes()
        for doc_id, t in texts.items()
    }
    assert collect_by_key(STAGES[-1][1](spark, docs_df, ""), "ids") == expected


def test_empty_corpus(spark, tmp_path):
    create_corpus_df(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert run(spark, str(tmp_path)).collect() == []
