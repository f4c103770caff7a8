"""Column expressions: text cleaning, word splitting, tokens, time floors, JSON paths.

Every function here returns a native Spark Column, so it runs inside whole-stage
code generation and never leaves the JVM.
"""
