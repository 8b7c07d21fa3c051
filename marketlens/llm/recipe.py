"""Configuration for the standard training corpus, shared by the jobs and the pipeline."""

from marketlens.llm.mixing import MixConfig

# Vocabulary files and end-of-document token ids for token files and packed sequences.
STORAGE_VOCABULARY = "byte_bpe_50k.json"
STORAGE_END_ID = 0
PACKING_VOCABULARY = "word_bpe_49k.json"
PACKING_END_ID = 1

TRAINING_MIX = MixConfig(weights=(5, 2, 1), budget=1.5, max_copies=2)
