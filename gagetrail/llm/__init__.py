"""Operations on text corpora for training language models.

Near-duplicate and repeated-passage removal, benchmark decontamination,
main-text extraction from web pages, license scans, quality scoring, source
mixing and token files. Each module holds one operator with a general
interface; ``queries`` applies them to a folder of corpus tables.
"""
