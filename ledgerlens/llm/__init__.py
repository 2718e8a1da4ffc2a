"""Operations for preparing language-model training data.

Each module holds one operation as functions over DataFrames; ``jobs`` applies
them to a folder of tables. Functions that run inside tasks need this package on
the executors: install it there or call ``storage.share_code`` once, as the jobs
do. Nothing else in the library imports this subpackage.
"""
