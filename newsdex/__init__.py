"""newsdex: an entity index for news articles, built from Spark DataFrame operations.

Raw articles go in; the index comes out as a bag of postings, one per mention of a
person, place, organisation or country: ``term&&title_key&&stamp``. The steps are
segmentation, tokenisation, dictionary (gazetteer) tagging or an external tagger's
labels, carry and chunk rules, genitive variants, country resolution through a
demonym alias map, and postings assembly.

Sub-packages:

* ``sources``   - readers and writers for articles, dictionaries and posting files
* ``functions`` - column expressions (segment split, tokens, Java string hash, stamps)
* ``operators`` - DataFrame -> DataFrame building blocks of the index
* ``plans``     - named jobs over a folder of tables, ready to run
* ``streaming`` - Structured Streaming versions of the ingest and index jobs
"""

__version__ = "0.1.0"
