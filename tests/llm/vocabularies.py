"""Reference tokenization that calls the public tokenizers in ``$TOKENIZER_DIR`` directly."""

from functools import cache

from tokenizers import Tokenizer

from scorekit.llm.tokens import read_tokenizer

BYTE_BPE = "byte_bpe_50k.json"
WORD_BPE = "word_bpe_49k.json"

definition = cache(read_tokenizer)


@cache
def _tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_str(definition(name))


def get_reference_token_ids(name: str, text: str | None, end_id: int) -> list[int]:
    return [*_tokenizer(name).encode(text or "", add_special_tokens=False).ids, end_id]
