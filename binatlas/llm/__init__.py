"""Text corpus preprocessing for language-model training.

Cleaning: `html_text`, `licenses`, `quality`, `jaccard`, `decontamination` and `pii`.
Encoding and storage: `pieces`, `token_store` and `warc`. Search: `neighbours`.
`queries` applies each step to the tables in a data folder.
"""
