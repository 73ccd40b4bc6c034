"""The whole chain from documents to token sequences. All texts are made up for the test."""

import os

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from slotwatch.llm import packing


def test_documents_become_sequences_without_copies_personal_data_or_texts_in_no_language(spark, scratch_dir):
    story = " ".join(f"word{i} of a long story" for i in range(30))
    note = "please write to somebody@example.org before the end of the week"
    rows = [(1, story, "en"), (2, story + " again", None), (3, note, None), (4, "... 123 ...", "en"), (5, None, "en"), (6, "ein ganz anderer Text", "de")]
    table = spark.createDataFrame([(*row, "web", len(row[1] or "")) for row in rows], "doc_id long, text string, lang string, source string, n_chars long")
    table.write.parquet(os.path.join(scratch_dir, "documents.parquet"))

    sequences = corpus_pipeline.run(spark, scratch_dir).collect()

    file = packing.default_tokenizer()
    tokenizer, width, texts = Tokenizer.from_file(file), packing.id_width(file), {}
    for row in sequences:
        ids = np.frombuffer(row["ids"], dtype=f"<u{width}")
        for doc_id, a, b in zip(row["doc_ids"], row["offsets"], [*row["offsets"][1:], len(ids)]):
            assert ids[b - 1] == packing.END_OF_DOCUMENT
            texts[doc_id] = tokenizer.decode(ids[a : b - 1].tolist())
    assert texts == {1: story, 3: note.replace("somebody@example.org", "<EMAIL>"), 6: rows[-1][1]}
