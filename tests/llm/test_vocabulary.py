import pyarrow as pa
from tokenizers import Tokenizer

from shortlist.llm import tokens


def test_vocabulary_is_validated_without_loading_full_tokenizer(monkeypatch):
    with monkeypatch.context() as patch:
        patch.setattr(tokens, "Tokenizer", None)
        vocabulary = tokens.Vocabulary.read()
    assert vocabulary.ranks
    text = "Plain words, другие слова and 12 numbers."
    ids, _ = tokens.TokenEncoder(vocabulary).encode(pa.array([text]))
    assert (
        ids.tolist()
        == Tokenizer.from_str(vocabulary.definition)
        .encode(text, add_special_tokens=False)
        .ids
    )
