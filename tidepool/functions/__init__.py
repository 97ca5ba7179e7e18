"""Column expressions used by the jobs: parsing, tokenizing and decoding.

All of them are built-in Spark expressions (JVM-side, inside whole-stage codegen) except
`json_fields`, an Arrow-batched pandas UDF, used because Spark's JSON readers rewrite number
text (`12.50` becomes `12.5`) and accept trailing garbage after an object.
"""
