"""Preparing text corpora for language-model training: language labels, page text, near-duplicate
groups, benchmark leaks, quality scores, URL rules, token counts, packing, exact vector search,
preference pairs, repetitions and fill-in-the-middle texts. Each module holds one operator and the job
that applies it to a folder of tables.
"""
