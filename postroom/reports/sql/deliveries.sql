-- Each address that a message was delivered to, and the mailbox that it names.
SELECT *, regexp_replace(address, '\+[^@]*', '') AS mailbox
FROM (
    SELECT msg_id, from_addr, labels, unnest(regexp_extract_all(delivered_to, '[^,]+')) AS address
    FROM $mail_facts
)
