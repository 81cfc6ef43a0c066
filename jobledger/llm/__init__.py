"""Operations on text corpora for training language models: one module for each."""
