"""Operations for preparing text corpora: one module per operation, queries in ``queries``."""
