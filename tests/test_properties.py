"""Property checks on generated small tables: counting laws and idempotence."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from veritable.operators import cleaning as cl
from veritable.operators import duplicates as dup

cell = st.one_of(st.none(), st.sampled_from(["a", "A", " a", "b\t", "", "ß", "x y"]))
rows = st.lists(st.tuples(cell, cell, st.one_of(st.none(), st.integers(0, 3))), min_size=0, max_size=25)
SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(rows)
def test_removable_plus_unique_is_row_count(spark, data):
    df = spark.createDataFrame(data, "p string, q string, n int")
    r = dup.row_duplicate_stats(df).first()
    assert r.removable_duplicates + r.unique_rows == len(data)
    assert r.unique_rows == len(set(data))
    assert r.total_duplicates <= len(data)


@SETTINGS
@given(rows)
def test_cleaning_steps_are_idempotent(spark, data):
    df = spark.createDataFrame(data, "p string, q string, n int")

    def rows_of(frame):
        return sorted(map(tuple, frame.collect()), key=repr)

    distinct = cl.drop_duplicate_rows(df)
    assert rows_of(cl.drop_duplicate_rows(distinct)) == rows_of(distinct)
    normalized = cl.normalize_text(df)
    assert rows_of(cl.normalize_text(normalized)) == rows_of(normalized)
    # Normalising after de-duplication may create new equal rows; they stay, so counts never grow.
    assert cl.normalize_text(distinct).count() == distinct.count() <= len(data)


@SETTINGS
@given(rows)
def test_similarity_matrix_is_symmetric(spark, data):
    df = spark.createDataFrame(data, "p string, q string, n int")
    m = {(r.row_column, r.col_column): r.similarity for r in dup.similarity_matrix(df, threshold=50).collect()}
    assert all(m[(b, a)] == v for (a, b), v in m.items())
