SELECT train_label, transactionid, card1, addr1, anchor_day,
    coalesce(card1::VARCHAR, '\N') || '_' || coalesce((addr1 + 0)::VARCHAR, '\N') || '_' || anchor_day
        AS uid,
    count(*) OVER (PARTITION BY card1, addr1, anchor_day) AS entity_rows
FROM payments
