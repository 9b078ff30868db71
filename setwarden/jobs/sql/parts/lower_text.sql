-- `text` lower-cased in full: a dotted I keeps its dot, and a sigma at a word's end is final.
lower(regexp_replace(replace(text, 'İ', 'i' || chr(775)), '(\pL)Σ(\PL|\z)', '\1ς\2', 'g'))
