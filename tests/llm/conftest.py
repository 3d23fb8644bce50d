import pytest


@pytest.fixture(scope="session")
def documents(spark):
    """Builds a documents table from (doc_id, text) pairs, with a clashing extra column."""
    def build(rows, **columns):
        names = ["doc_id", "text", *columns]
        values = [(*row, *(column[i] for column in columns.values())) for i, row in enumerate(rows)]
        kinds = {"lang": "string", "source": "string", "score": "string", "id": "string", "quality": "string"}
        schema = ", ".join(["doc_id long", "text string", *[f"{name} {kinds[name]}" for name in names[2:]]])
        return spark.createDataFrame(values, schema)

    return build
