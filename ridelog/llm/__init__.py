"""Text corpus preprocessing for language model training.

Operators take and return DataFrames. Those that return input rows preserve all input columns, except that an output
column replaces an input column of the same name. Intermediate results are written under ``spark.checkpoint.dir``.
"""

from ridelog.llm.chat import format_chats
from ridelog.llm.chat_audit import audit_chats
from ridelog.llm.decontamination import (
    cut_contamination,
    drop_contaminated,
    find_contamination,
)
from ridelog.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from ridelog.llm.language import (
    CrfTraining,
    filter_languages,
    identify_languages,
    train_language_model,
)
from ridelog.llm.line_dedup import LineIndex, drop_repeated_lines
from ridelog.llm.mixing import Curriculum, mix_documents, plan_mix
from ridelog.llm.segmentation import count_words, segment_names
from ridelog.llm.sharding import assign_shards, shard_documents, write_shards
from ridelog.llm.simhash import drop_near_duplicates, find_near_duplicates
from ridelog.llm.toxicity import Ftrl, score_toxicity, train_toxicity
from ridelog.llm.url_filter import Rule, filter_urls

__all__ = [
    "CrfTraining",
    "Curriculum",
    "Ftrl",
    "LineIndex",
    "Rule",
    "assign_shards",
    "audit_chats",
    "count_words",
    "cut_contamination",
    "drop_contaminated",
    "drop_exact_duplicates",
    "drop_near_duplicates",
    "drop_repeated_lines",
    "filter_languages",
    "filter_urls",
    "find_contamination",
    "find_exact_duplicates",
    "find_near_duplicates",
    "format_chats",
    "identify_languages",
    "mix_documents",
    "plan_mix",
    "score_toxicity",
    "segment_names",
    "shard_documents",
    "train_language_model",
    "train_toxicity",
    "write_shards",
]
