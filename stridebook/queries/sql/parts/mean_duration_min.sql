list_reduce([sum(duree_s), count(duree_s) * 6], {{parts/rounded_quotient}}) / 10
