"""Operations that prepare text and vectors as training data.

Each module holds one operation; ``queries`` applies them to the tables of a
data folder.  Nothing else in the library imports this package.
"""
