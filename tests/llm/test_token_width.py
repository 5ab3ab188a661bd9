"""Sequences of 16-bit ids take no vocabulary that is larger."""

import pytest
from tokenizers import Tokenizer
from tokenizers.models import WordLevel

from eventflow.llm.packing import default_tokenizer
from eventflow.llm.training_order import token_sequences


def test_large_vocabularies_are_refused(odd_docs, tmp_path):
    path = str(tmp_path / "large.json")
    Tokenizer(WordLevel({f"w{i}": i for i in range(65_537)}, unk_token="w0")).save(path)
    with pytest.raises(ValueError, match="65,536"):
        token_sequences(odd_docs, path)
    assert token_sequences(odd_docs, default_tokenizer()).count() > 0
