"""DataFrame -> DataFrame operators. Each works on batch input and, unless its
docstring says otherwise, on streaming input too."""
