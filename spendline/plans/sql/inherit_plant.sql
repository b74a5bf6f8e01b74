SELECT ebeln, ebelp, ekko.werks FROM ekpo JOIN ekko USING (ebeln)
