SELECT applyid,
       (ovdprinpenint::DECIMAL(27, 2) + ovdintpenint)::DECIMAL(28, 2) AS overduefine,
       ovdprin::DECIMAL(28, 2) AS dueseed, ovdint::DECIMAL(28, 2) AS dueinterest,
       0::DECIMAL(28, 2) AS remainremain, 0::DECIMAL(28, 2) AS dueremain
FROM partner_plan
