-- billing reconciliation
-- The job's answer in DuckDB SQL, over the clinic tables registered as views under their names.
WITH t AS (SELECT DISTINCT tid, did, tcid, treatment_date FROM treatment_info),
r AS (
    SELECT b.bid, b.tid, b.billing_date, b.treatment_cost, b.consultation_fee, b.gross_amount,
           b.insurance_amount, b.patient_amount, b.payment_model, t.treatment_date,
           d.did AS d_did, c.cid AS c_cid, i.insid AS i_insid, tc.tcid AS tc_tcid,
           tc.treatment_cost AS catalog_cost, i.payment_model AS policy_model,
           i.coverage_percentage, i.discount_percentage
    FROM billing_info b
    LEFT JOIN t ON b.tid = t.tid
    LEFT JOIN diagnosis_info d ON t.did = d.did
    LEFT JOIN consultation_info c ON d.cid = c.cid
    LEFT JOIN insurance_info i ON c.insid = i.insid
    LEFT JOIN treatment_costs tc ON t.tcid = tc.tcid
),
e AS (
    SELECT *,
           (d_did IS NOT NULL AND c_cid IS NOT NULL AND i_insid IS NOT NULL AND tc_tcid IS NOT NULL) AS linked,
           lower(regexp_replace(policy_model, '^\s+|\s+$', '', 'g')) AS m
    FROM r
),
x AS (
    SELECT *,
           CAST(round_even(CASE WHEN m = 'copay' THEN gross_amount * coverage_percentage * 0.01 ELSE 0 END, 2)
                AS DECIMAL(10, 2)) AS exp_ins,
           CAST(round_even(CASE WHEN m = 'copay' THEN gross_amount - gross_amount * coverage_percentage * 0.01
                                WHEN m = 'dental discount' THEN gross_amount - gross_amount * discount_percentage * 0.01
                                ELSE gross_amount END, 2) AS DECIMAL(10, 2)) AS exp_pat,
           date_diff('day', treatment_date, billing_date) AS lag
    FROM e
)
SELECT DISTINCT bid, tid, "check" FROM (
    SELECT bid, tid, 'unlinked' AS "check" FROM x WHERE NOT linked
    UNION ALL
    SELECT bid, tid, 'treatment_cost' FROM x WHERE linked AND treatment_cost IS DISTINCT FROM catalog_cost
    UNION ALL
    SELECT bid, tid, 'gross_amount' FROM x
    WHERE linked AND gross_amount IS DISTINCT FROM treatment_cost + consultation_fee
    UNION ALL
    SELECT bid, tid, 'insurance_amount' FROM x WHERE linked AND insurance_amount IS DISTINCT FROM exp_ins
    UNION ALL
    SELECT bid, tid, 'patient_amount' FROM x WHERE linked AND patient_amount IS DISTINCT FROM exp_pat
    UNION ALL
    SELECT bid, tid, 'payment_model' FROM x WHERE linked AND payment_model IS DISTINCT FROM policy_model
    UNION ALL
    SELECT bid, tid, 'billing_date' FROM x
    WHERE linked AND (treatment_date IS NULL OR lag < 0 OR lag > 7)
)
