"""Operations on text corpora, web pages and embeddings for preparing
language-model training data. Each module holds one operator and the job that
applies it to a folder of tables."""
