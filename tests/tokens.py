"""Reference tokenization without Spark, used to verify written token sequences."""

from collections import defaultdict
from functools import cache

from tokenizers import Tokenizer

from tests.support import collect_rows
from threshmill.functions.tokens import get_default_vocabulary

EOS_TOKEN_ID = 50256


@cache
def tokenizer():
    reference_tokenizer = Tokenizer.from_file(get_default_vocabulary().path)
    reference_tokenizer.encode_special_tokens = True
    return reference_tokenizer


def encode(text):
    return tokenizer().encode(text or "", add_special_tokens=False).ids


def reconstruct_token_streams(sequences, length=2048):
    """Validate sequence boundaries and return the concatenated token IDs per split and shard."""
    streams = defaultdict(list)
    rows = collect_rows(sequences.select("split", "shard", "seq_no", "token_ids"))
    for split, shard, seq_no, token_ids in sorted(rows):
        assert (
            len(streams[split, shard]) == seq_no * length
            and 0 < len(token_ids) <= length
        )
        streams[split, shard] += token_ids
    return streams
