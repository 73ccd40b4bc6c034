"""Operators on tables that are empty, repeat rows, use clashing column names or hold a very long run of blanks. All texts are made up."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from slotwatch.llm import infilling, mixing, nearest, packing, personal_data, sharding, shingle_join

CLASHING = ("along_size", "size", "place", "row", "file", "shard", "slot", "key", "stretch", "name", "n", "form", "piece", "ids")


@pytest.fixture(scope="module")
def documents(spark):
    texts = ["same text of some words"] * 3 + [None, "", "x" + " " * 2_000_000 + "y", "mail to somebody@example.org"]
    frame = spark.createDataFrame([(min(i, 5), t, "en", "web") for i, t in enumerate(texts)], "doc_id long, text string, lang string, source string")
    return frame.withColumns({c: F.lit("taken") for c in CLASHING})


OPERATORS = {
    "mixing": (lambda d, path: mixing.mix(d, mixing.word_count(F.col("text"))), 7),
    "infilling": (lambda d, path: infilling.fill_in_middle(d), 7),
    "sharding": (lambda d, path: sharding.write_shards(d, path, 3), 7),
    "personal data": (lambda d, path: personal_data.mask_documents(d), 7),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_operators_return_a_row_for_each_row(documents, scratch_dir, name):
    operator, rows = OPERATORS[name]
    assert len(operator(documents, os.path.join(scratch_dir, "all")).collect()) == rows
    assert operator(documents.where("false"), os.path.join(scratch_dir, "none")).isEmpty()


def test_other_columns_of_sharded_documents_stay(documents, scratch_dir):
    row = sharding.write_shards(documents, os.path.join(scratch_dir, "shards"), 2).first()
    assert all(row[c] == "taken" for c in CLASHING if c not in ("shard", "slot"))


def test_a_long_run_of_blanks_gets_the_tokenizers_ids(documents):
    file = packing.default_tokenizer()
    long = documents.where("length(text) > 1000000")
    pieces = packing.tokenize(long, file).orderBy("piece").collect()
    ids = np.frombuffer(b"".join(p.ids for p in pieces), dtype="<u4").tolist()
    want = Tokenizer.from_file(file).encode(long.first().text, add_special_tokens=False).ids
    assert ids == [*want, packing.END_OF_DOCUMENT]


def test_no_vectors_have_no_neighbours(spark):
    none = spark.createDataFrame([], "vec_id long, vector array<long>, cell int")
    assert nearest.nearest(none, F.lit(True), 5).isEmpty()


def test_repeated_rows_stay_one_group(documents):
    one = shingle_join.one_of_each_group(documents.where("text LIKE 'same%'"))
    assert [r.text for r in one.collect()] == ["same text of some words"]
