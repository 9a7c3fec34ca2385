"""Test that operators overwrite an input column named like their output, with no other changes."""

import pytest
from pyspark.sql import functions as F

from ligandry.llm.lexicon import Lexicon
from ligandry.llm.line_dedup import remove_repeated_chunks
from ligandry.llm.personal_data import find_personal_data
from ligandry.llm.secret_scan import find_secrets
from ligandry.llm.toxicity import ToxicityModel
from tests.llm.corpus import make_documents_df

OPERATORS = {
    "secrets": find_secrets,
    "n_lines_removed": remove_repeated_chunks,
    "n_paragraph_lines": remove_repeated_chunks,
    "personal_data": find_personal_data,
    "score": ToxicityModel(Lexicon({"blargost": 1.0})).scored,
}


@pytest.mark.parametrize("name", OPERATORS)
def test_output_overwrites_input_column_with_same_name(spark, name):
    # The insult, password and email address are synthetic test data.
    text = "blargost password=madeup123 ann@example.org"
    documents = make_documents_df(spark, [(1, text)]).drop(name)
    conflicting = documents.withColumn(name, F.lit("extra"))
    assert (
        OPERATORS[name](conflicting).first().asDict()
        == OPERATORS[name](documents).first().asDict()
    )
