import pytest
from haulcast.session import is_data_error


@pytest.mark.parametrize("kind", [ArithmeticError, MemoryError, OSError])
def test_only_numerical_errors_are_classified_as_data_errors(spark, kind):
    def fail(_):
        raise kind("made up for the test")

    with pytest.raises(Exception) as exc_info:
        spark.range(1).mapInPandas(
            lambda batches: map(fail, batches), "id long"
        ).collect()
    assert (
        is_data_error(exc_info.value)
        == is_data_error(kind())
        == (kind is ArithmeticError)
    )
