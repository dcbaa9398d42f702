"""Operators that prepare a text corpus for training a language model.

They take DataFrames with an integer ``doc_id`` column and a ``text`` column. The rest of the
library does not depend on this subpackage or on the ``llm`` extra that it requires.
"""

from tableferry.llm.bloom_lm import BloomOptions, train_bloom_model
from tableferry.llm.jaccard_join import JaccardJoin, drop_near_duplicates
from tableferry.llm.kneser_ney import train_kneser_ney
from tableferry.llm.mixing import cycle_weights, mix_sources
from tableferry.llm.packing import Capacity, assemble_sequences, cut_pieces, pack_pieces
from tableferry.llm.pseudonyms import pseudonymise
from tableferry.llm.quality_classifier import train_quality_classifier
from tableferry.llm.quality_rules import Rule, judge_by_rules
from tableferry.llm.secret_scan import (
    Detector,
    attach_findings,
    find_secrets,
    mask_secrets,
)
from tableferry.llm.threshold_search import search_top_k
from tableferry.llm.token_store import TokenStore, write_token_store

__all__ = [
    "BloomOptions",
    "Capacity",
    "Detector",
    "JaccardJoin",
    "Rule",
    "TokenStore",
    "assemble_sequences",
    "attach_findings",
    "cut_pieces",
    "cycle_weights",
    "drop_near_duplicates",
    "find_secrets",
    "judge_by_rules",
    "mask_secrets",
    "mix_sources",
    "pack_pieces",
    "pseudonymise",
    "search_top_k",
    "train_bloom_model",
    "train_kneser_ney",
    "train_quality_classifier",
    "write_token_store",
]
