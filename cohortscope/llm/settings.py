"""Production settings for the corpus jobs, where they differ from the operator defaults."""

import os
from dataclasses import replace
from pathlib import Path

from cohortscope.errors import InputError
from cohortscope.llm.mixing import MixLevel, MixConfig
from cohortscope.llm.url_filter import ALLOW, BLOCK, UrlRule

# Vocabulary file names in the tokenizer directory, and the model's maximum sequence length.
COUNTING_TOKENIZER = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"
TOKEN_LIMIT = 1024

# Documents are assigned to folds by id; the language model is never trained on the held-out fold.
LANGUAGE_FOLDS = 4
HELD_OUT_FOLD = 2

URL_RULES = (
    UrlRule(ALLOW, "org", "/"),
    UrlRule(BLOCK, "example.org", "/es/"),
    UrlRule(BLOCK, "example.org", "/en/1"),
    UrlRule(ALLOW, "com", "/fr/"),
    UrlRule(BLOCK, "com", "/de/"),
)

# Source ids per domain, and the target weights. Sources within a language are weighted equally.
DOMAIN_SOURCES = {"web": range(0, 10), "books": range(10, 15), "forums": range(15, 20)}
DOMAIN_WEIGHTS = {"web": 0.5, "books": 0.3, "forums": 0.15}
LANGUAGE_WEIGHTS = {"en": 0.5, "de": 0.15, "fr": 0.15, "es": 0.15}
UNLISTED_WEIGHT = 0.05

_DOMAINS = {
    f"src{n}": domain
    for domain, source_ids in DOMAIN_SOURCES.items()
    for n in source_ids
}
_LEVELS = (
    MixLevel("source", DOMAIN_WEIGHTS, UNLISTED_WEIGHT, groups=_DOMAINS),
    MixLevel("lang", LANGUAGE_WEIGHTS, UNLISTED_WEIGHT),
    MixLevel("source"),
)
# A corpus-sized mix that upsamples scarce sources for up to two epochs, and a mix with no repeats.
TRAINING_MIX = MixConfig(_LEVELS, share=1.0, max_epochs=2)
SINGLE_EPOCH_MIX = replace(TRAINING_MIX, share=0.8, max_epochs=1)


def tokenizer_file(name: str, directory: str | None = None) -> Path:
    """Return the path of a vocabulary file in ``directory``, defaulting to ``TOKENIZER_DIR``."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise InputError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return Path(directory, name)
