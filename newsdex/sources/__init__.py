"""Readers and writers: Parquet tables, raw feed CSV and country TSV files, posting files."""

from newsdex.sources.tables import read_table, Tables
from newsdex.sources.feeds import read_article_csv, read_country_tsv

__all__ = [
    "read_table", "Tables", "read_article_csv", "read_country_tsv",
    
    
]
