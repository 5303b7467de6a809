"""Text corpus preparation for language-model training: filtering, deduplication, decontamination and packing.

Operators read the ``doc_id`` and ``text`` columns unless documented otherwise. Nothing else in the library imports this
package, so it can be left out of an installation.
"""
