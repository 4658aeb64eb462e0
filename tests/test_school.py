"""School tests on small inputs with hand-computed expected results."""

from datetime import date, datetime

from metricloom.plans import school
from tests.support import collect_sorted_rows


def make_answers(student, count, **columns):
    return [{"st_id": student, "correct": True, **columns}] * count


def test_multiple_purchases_do_not_double_count_revenue(spark, source_of):
    source = source_of(
        stud_groups=[{"id": student, "grp": "A"} for student in (1, 1, 2, 3)],
        peas=make_answers(1, 10, subject="Math") + make_answers(2, 9, subject="math"),
        stud_checks=[
            {"student_id": id_, "rev": 100, "subject": "Math"} for id_ in (1, 1, 2)
        ],
    )
    funnel = school.trial_funnel_metrics(spark, source).first()

    assert (funnel.students, funnel.active_students, funnel.revenue) == (3, 1, 300)
    assert (funnel.cr, funnel.cr_active, funnel.cr_math) == (66.67, 200, 200)


def test_diligent_students_can_be_filtered_by_month(spark, source_of):
    september = datetime(2024, 9, 30, 23, 59)
    october = datetime(2024, 10, 1)
    cross_month_answers = make_answers(1, 10, attempted_at=september) + make_answers(
        1, 10, attempted_at=october
    )
    source = source_of(
        peas=cross_month_answers
        + make_answers(2, 20, attempted_at=october)
        + make_answers(3, 19)
    )

    assert collect_sorted_rows(school.diligent_students(spark, source)) == [
        (1, 20),
        (2, 20),
    ]
    assert collect_sorted_rows(
        school.diligent_students(spark, source, month=date(2024, 10, 9))
    ) == [(2, 20)]


def test_fully_refunded_student_is_not_a_payer(spark, source_of):
    source = source_of(
        stud_groups=[{"id": student, "grp": "B"} for student in (1, 2)],
        active_studs=[{"student_id": student} for student in (1, 2, 2)],
        stud_checks=[
            {"student_id": id_, "rev": rev} for id_, rev in ((1, 50), (1, -50), (2, 30))
        ],
    )
    assert collect_sorted_rows(school.revenue_metrics(spark, source)) == [
        ("B", 2, 1, 0.5, 15, 30)
    ]
