"""Text preprocessing for language-model training: cleaning, deduplication, tokenization, packing and sharding.

All operators handle edge cases the same way, unless their docstring says otherwise:

- A *word* is a run of characters other than space, tab, line feed, vertical tab, form feed and carriage return.
- Null text is treated as an empty string. Texts are never truncated, regardless of length.
- Empty input produces an empty result with the usual schema.
- Columns that an operator does not read never affect it, whatever their names or values. When they are passed
  through, an added column replaces any existing column of the same name.
"""
